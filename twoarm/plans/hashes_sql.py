"""XXH32 and XXH64 in DuckDB SQL, following the xxHash specification, for the ``*_sql`` modules."""

# XXH32 and XXH64 prime constants, numbered as in the specification.
_PRIMES_32 = (None, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
_PRIMES_64 = (
    None,
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class _UnsignedArithmetic:
    """SQL expression builder for fixed-width unsigned integer arithmetic."""

    def __init__(self, bits: int):
        self.bits = bits

    def wrap(self, value: str) -> str:
        return f"(({value}) % {2**self.bits}::UHUGEINT)"

    def plus(self, value: str, constant: int) -> str:
        return self.wrap(f"{value} + {constant % 2**self.bits}::UHUGEINT")

    def times(self, value: str, prime: int) -> str:
        return self.wrap(f"{self.wrap(value)} * {prime}::UHUGEINT")

    def rotated(self, value: str, bits: int) -> str:
        concatenated = f"{self.wrap(value)} * {2**self.bits + 1}::UHUGEINT"
        return self.wrap(f"{concatenated} // {2 ** (self.bits - bits)}::UHUGEINT")

    def folded(self, value: str, bits: int) -> str:
        return f"xor({value}, {value} // {2**bits}::UHUGEINT)"


def _read_little_endian(offset: str | int, size: int) -> str:
    hex_pairs = (
        f"substr(bytes, 2 * ({offset} + {byte}) + 1, 2)"
        for byte in reversed(range(size))
    )
    return f"('0x' || {' || '.join(hex_pairs)})::UBIGINT::UHUGEINT"


def _apply_hash_steps(relation: str, steps: list[str]) -> str:
    """Wrap ``relation`` in one subquery per step, each replacing the hash state column ``h``."""
    for step in steps:
        relation = f"(SELECT * REPLACE ({step} AS h) FROM {relation})"
    return relation


def with_score(relation: str) -> str:
    """Add the assignment ``score`` to a relation with ``user_id`` and a non-negative ``salt``."""
    u32 = _UnsignedArithmetic(32)
    p = _PRIMES_32
    seed = 6530
    lanes = []
    for index, (initial, rotation) in enumerate(
        zip((p[1] + p[2], p[2], 0, -p[1]), (1, 7, 12, 18))
    ):
        lane = u32.plus(
            u32.times(_read_little_endian(4 * index, 4), p[2]), seed + initial
        )
        lanes.append(u32.rotated(u32.times(u32.rotated(lane, 13), p[1]), rotation))
    tail = (
        _read_little_endian(16, 4),
        "salt::UHUGEINT",
        f"salt::UHUGEINT // {2**32}::UHUGEINT",
    )
    steps = [
        u32.plus(" + ".join(lanes), 28),
        *(
            u32.times(u32.rotated(f"h + {u32.times(word, p[3])}", 17), p[4])
            for word in tail
        ),
        u32.times(u32.folded("h", 15), p[2]),
        u32.times(u32.folded("h", 13), p[3]),
        u32.folded("h", 16),
    ]
    hashed = _apply_hash_steps(
        f"(SELECT *, sha1(user_id) AS bytes, 0 AS h FROM {relation})", steps
    )
    return (
        f"(SELECT * EXCLUDE (bytes, h), h::DOUBLE / 4294967295 AS score FROM {hashed})"
    )


def with_user_key(relation: str) -> str:
    """Add ``user_key``, the signed XXH64 of ``user_id`` with seed 0."""
    u64, p = _UnsignedArithmetic(64), _PRIMES_64

    def apply_round(acc: str, word: str) -> str:
        return u64.times(u64.rotated(f"{acc} + {u64.times(word, p[2])}", 31), p[1])

    def reduce_offsets(offsets: str, initial: str, step: str) -> str:
        return f"list_reduce(list_prepend({initial}, {offsets}::UHUGEINT[]), lambda acc, pos: {step})"

    def read_word(size: int) -> str:
        return _read_little_endian("pos::BIGINT", size)

    zero = "0::UHUGEINT"
    lanes = ", ".join(
        reduce_offsets(
            f"range({8 * i}, n // 32 * 32, 32)",
            u64.plus(zero, initial),
            apply_round("acc", read_word(8)),
        )
        for i, initial in enumerate((p[1] + p[2], p[2], 0, -p[1]))
    )
    merged = " + ".join(
        u64.rotated(f"lanes[{i}]", rotation)
        for i, rotation in enumerate((1, 7, 12, 18), 1)
    )
    tail_8_bytes = u64.plus(
        u64.times(
            u64.rotated(f"xor(acc, {apply_round(zero, read_word(8))})", 27), p[1]
        ),
        p[4],
    )
    tail_4_bytes = u64.plus(
        u64.times(u64.rotated(f"xor(acc, {u64.times(read_word(4), p[1])})", 23), p[2]),
        p[3],
    )
    tail_1_byte = u64.times(
        u64.rotated(f"xor(acc, {u64.times(read_word(1), p[5])})", 11), p[1]
    )
    steps = [
        u64.wrap(merged),
        *(
            u64.plus(
                u64.times(f"xor(h, {apply_round(zero, f'lanes[{i}]')})", p[1]), p[4]
            )
            for i in (1, 2, 3, 4)
        ),
        u64.wrap(f"if(n < 32, {p[5]}::UHUGEINT, h) + n::UHUGEINT"),
        reduce_offsets("range(n // 32 * 32, n // 8 * 8, 8)", "h", tail_8_bytes),
        reduce_offsets("range(n // 8 * 8, n // 4 * 4, 4)", "h", tail_4_bytes),
        reduce_offsets("range(n // 4 * 4, n)", "h", tail_1_byte),
        u64.times(u64.folded("h", 33), p[2]),
        u64.times(u64.folded("h", 29), p[3]),
        f"{u64.folded('h', 32)}::HUGEINT",
    ]
    encoded = f"(SELECT *, hex(encode(user_id)) AS bytes, strlen(user_id) AS n FROM {relation})"
    hashed = _apply_hash_steps(
        f"(SELECT *, [{lanes}] AS lanes, 0 AS h FROM {encoded})", steps
    )
    signed = f"(h - if(h < {2**63}, 0, {2**64}))::BIGINT"
    return (
        f"(SELECT * EXCLUDE (bytes, n, lanes, h), {signed} AS user_key FROM {hashed})"
    )
