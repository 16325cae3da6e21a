import random

import numpy as np

from gridshade.llm import packets, relays
from gridshade.llm.language_model import LanguageModel
from gridshade.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text


def test_high_shard_count_does_not_fragment_packets(spark):
    n_shards = 10_000
    n_blocks = 200
    records_per_block = 5000

    def generate_records(batches):
        for batch in batches:
            for seed in batch["id"].to_pylist():
                yield [
                    np.random.default_rng(seed).integers(0, 2**62, records_per_block)
                ]

    router = relays.ShardRouter([np.int64], n_shards, lambda keys: keys % n_shards)
    packet_batch = (
        router.send(spark.range(n_blocks), generate_records)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    assert len(packet_batch) < 1.2 * n_shards
    assert (
        len(packets.unpack(packet_batch, [np.int64])[0]) == n_blocks * records_per_block
    )
    assert set(packets.unpack(packet_batch[:1], [np.int64])[0] % n_shards) == {
        packet_batch["shard"][0].as_py()
    }


def test_relayed_routing_matches_direct_routing(spark, tmp_path, monkeypatch):
    rng = random.Random(21)
    boilerplate = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, 80)} {boilerplate}" for _ in range(30)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, enumerate(texts))

    def compute_results(run_name):
        model = LanguageModel.train(docs, str(tmp_path / run_name), min_shards=7)
        return (
            model.score(docs).toArrow(),
            remove_repeated_passages(docs).drop("spans").toArrow(),
        )

    direct_results = compute_results("direct")
    monkeypatch.setattr(relays, "DIRECT_SHARDS", 2)
    for relayed, expected in zip(
        compute_results("relayed"), direct_results, strict=True
    ):
        assert_same_rows(relayed, expected)
