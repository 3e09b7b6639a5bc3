"""Route requests from corpus blocks to the shards of a table, with bounded fan-in per shard.

Every block sends a request to the shard that owns the most common word, making it a hot key. When
there are many blocks, requests go through intermediate relays: each merges its blocks' requests,
forwards the result as if it were a block itself, and splits the response among those blocks. This
limits every group to roughly ``fan_in`` rows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from twoarm.scratch import materialize_and_release

FAN_IN = 50_000


@dataclass(frozen=True)
class Exchange:
    """Map request rows, one per ``block`` and ``shard``, to response rows of ``answer_schema``.

    Attributes:
        answer: Computes the responses to all requests for one shard.
        merge: Combines several requests for one shard into a single request, returning its columns
            other than ``block`` and ``shard``.
        hand_down: Takes the original requests, in any order, and the response to the merged
            request, and returns a response for each original request.
    """

    answer_schema: str
    answer: Callable[[pa.Table], pa.Table]
    merge: Callable[[pa.Table], dict[str, pa.Array]]
    hand_down: Callable[[pa.Table, pa.Table], pa.Table]

    def ask(
        self, requests: DataFrame, num_blocks: int, fan_in: int = FAN_IN
    ) -> DataFrame:
        """Return the responses for ``num_blocks`` blocks. ``fan_in`` does not affect the result."""
        if fan_in < 2:
            raise ValueError("a relay must serve at least two blocks")
        if num_blocks <= fan_in:
            by_shard = requests.groupBy("shard")
            return by_shard.applyInArrow(
                lambda group: self.answer(group), self.answer_schema
            )

        def merge_requests(group: pa.Table) -> pa.Table:
            routing_keys = {"block": group["relay"][:1], "shard": group["shard"][:1]}
            return pa.table(routing_keys | self.merge(group))

        num_relays = math.ceil(num_blocks / fan_in)
        routed = requests.withColumn("relay", pmod(xxhash64("block"), num_relays))
        by_relay = materialize_and_release(routed).groupBy("shard", "relay")
        responses = self.ask(
            by_relay.applyInArrow(merge_requests, requests.schema), num_relays, fan_in
        )
        return by_relay.cogroup(responses.groupBy("shard", "block")).applyInArrow(
            lambda group, response: self.hand_down(group, response), self.answer_schema
        )
