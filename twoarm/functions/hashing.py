"""User id hashes, implemented with built-in functions so that they run in generated JVM code.

``user_key`` is XXH64. The assignment score is XXH32, which Spark lacks, over the SHA-1 of the
id followed by an 8-byte salt. That input is always seven little-endian words, so the published
xxHash algorithm unrolls into a fixed sequence of 32-bit operations, implemented here on longs.
"""

# Spark's xxhash64 starts from seed 42 and uses each argument's hash as the seed for the next.
# This value hashes to 0, so the following argument is hashed with the standard seed.
_RESET_SEED_TO_ZERO = -365884300664092260

# Seed of the assignment hash; every system that assigns or audits arms must use the same one.
ASSIGNMENT_SEED = 6530

# The first four XXH32 primes, from the xxHash specification.
_PRIME_1 = 0x9E3779B1
_PRIME_2 = 0x85EBCA77
_PRIME_3 = 0xC2B2AE3D
_PRIME_4 = 0x27D4EB2F

_UINT32_MAX = 0xFFFFFFFF


def user_key(user_id: str) -> str:
    """Hash a UTF-8 id to a signed long with standard XXH64, to store and shuffle 8 bytes, not 36."""
    return f"if({user_id} IS NULL, NULL, xxhash64({_RESET_SEED_TO_ZERO}L, {user_id}))"


def digest_as_longs(digest: str) -> list[str]:
    """Split a hex SHA-1 digest into three big-endian integers of 8, 8 and 4 bytes."""
    return [
        f"bigint(conv(substr({digest}, {start}, 16), 16, -10))" for start in (1, 17, 33)
    ]


def xxh32_update_digest(first: str, second: str, last: str) -> str:
    """Return the salt-independent XXH32 state after consuming the ``digest_as_longs`` values."""
    words = [
        _swap_bytes(value, shift) for value in (first, second) for shift in (32, 0)
    ]
    offsets = (_PRIME_1 + _PRIME_2, _PRIME_2, 0, -_PRIME_1)
    rotations = (1, 7, 12, 18)
    lanes = []
    for word, offset, rotation in zip(words, offsets, rotations, strict=True):
        initial_state = f"{(ASSIGNMENT_SEED + offset) & _UINT32_MAX}L"
        lanes.append(
            _rotate_left(_mix(initial_state, word, _PRIME_2, 13, _PRIME_1), rotation)
        )
    input_bytes = 28
    return _update_word(f"{' + '.join(lanes)} + {input_bytes}", _swap_bytes(last, 0))


def xxh32_update_salt(state: str, salt: str) -> str:
    """Update an XXH32 state with a 64-bit salt, low word first."""
    return _update_word(
        _update_word(state, _low_word(salt)), f"shiftrightunsigned({salt}, 32)"
    )


def finalize_score(state: str) -> str:
    """Finalize an XXH32 state and scale the hash to the closed interval [0, 1]."""
    value = _multiply(_xor_shift(state, 15), _PRIME_2)
    value = _multiply(_xor_shift(value, 13), _PRIME_3)
    return f"{_xor_shift(value, 16)} / {_UINT32_MAX}D"


def _swap_bytes(value: str, shift: int) -> str:
    """Extract the 32-bit word at bit offset ``shift`` of a long and reverse its byte order."""
    shifted_bytes = (
        f"shiftleft(shiftright({value}, {shift + bit}) & 255, {24 - bit})"
        for bit in range(0, 32, 8)
    )
    return f"({' | '.join(shifted_bytes)})"


def _update_word(state: str, word: str) -> str:
    return _mix(state, word, _PRIME_3, 17, _PRIME_4)


def _mix(
    state: str, word: str, word_prime: int, rotation: int, state_prime: int
) -> str:
    acc = _low_word(f"{state} + {_multiply(word, word_prime)}")
    return _multiply(_rotate_left(acc, rotation), state_prime)


def _multiply(word: str, prime: int) -> str:
    # The signed form of the prime gives the same low 32 bits without overflowing a long.
    signed_prime = prime - (1 << 32) if prime >> 31 else prime
    return _low_word(f"{word} * {signed_prime}L")


def _rotate_left(word: str, bits: int) -> str:
    # A rotation is a shift modulo 2^32 - 1. Unlike two shifts and an OR, this references the word
    # only once, so nested rotations do not double the size of the expression.
    return f"((shiftleft({word}, {bits}) - 1) % {_UINT32_MAX}L + 1)"


def _xor_shift(word: str, bits: int) -> str:
    return f"({word} ^ shiftright({word}, {bits}))"


def _low_word(value: str) -> str:
    return f"(({value}) & {_UINT32_MAX}L)"
