"""Tests that the shuffle router delivers records intact with a bounded payload count per batch."""

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm.batches import map_batches
from jobmart.llm.parcels import (
    FAN_OUT_CONF_KEY,
    PAYLOAD_SCHEMA,
    Records,
    ShuffleRouter,
    decode_payloads,
)
from jobmart.llm.stages import settings
from tests.comparing import rows_of


@pytest.mark.parametrize(("fan_out", "shuffles"), [(50, 1), (8, 2), (4, 3)])
def test_delivers_each_record_exactly_once_with_its_text(spark, fan_out, shuffles):
    with settings(spark, {FAN_OUT_CONF_KEY: str(fan_out)}):
        router = ShuffleRouter(spark, 50)

    def encode_batch(batch):
        ids = batch["id"].to_numpy()
        order = np.argsort(ids % 50)
        records = Records([ids], batch["text"].cast(pa.large_binary()))
        return router.address(records, order, ids[order] % 50, order[:0])

    def decode_group(group):
        (ids,), texts = decode_payloads(group)
        destinations = np.full(len(ids), group["destination"][0].as_py())
        return {
            "id": ids,
            "place": destinations,
            "text": b"".join(texts).decode().split(),
        }

    input_df = spark.range(2000, numPartitions=3).selectExpr("id", "id || ' ' AS text")
    payloads_df = map_batches(input_df, encode_batch, PAYLOAD_SCHEMA)
    delivered_df = router.deliver(
        payloads_df, decode_group, "id long, place long, text string"
    )
    assert len(router.strides) == shuffles and payloads_df.count() <= 3 * fan_out
    assert rows_of(delivered_df) == [(n, n % 50, str(n)) for n in range(2000)]


def test_payload_count_and_size_are_bounded_with_millions_of_destinations(spark):
    router = ShuffleRouter(spark, 20_000_000)
    indices = np.arange(200_000)
    keys = np.sort(np.random.default_rng(1).integers(0, 2**62, len(indices)))
    destinations = (keys >> 31) * router.destinations >> 31
    payloads = router.address(Records([keys]), indices, destinations, indices[:0])[
        "parcel"
    ]
    assert len(payloads) < 300 and sum(map(len, payloads)) < 10 * len(indices)
