"""Test the packed join of seeds to their first occurrence against a pure-Python reference implementation."""

import numpy as np
import pyarrow as pa

from whirlgauge.llm.seed_exchange import (
    iter_hits_by_bucket,
    find_first_occurrence_hits,
    partition_seeds,
    make_seed_records,
)
from whirlgauge.llm.words import mix64


def test_hits_reference_first_occurrence_and_are_packed_into_few_rows(spark):
    rng = np.random.default_rng(1)
    seeds = mix64(rng.integers(0, 3000, 9000, np.uint64))
    doc_ids = rng.integers(-20, 20, 9000) * 2**57
    columns = [
        seeds,
        doc_ids,
        rng.permutation(9000),
        rng.integers(4, 20, 9000),
        rng.integers(0, 16, 9000),
    ]
    first_occurrences, expected = {}, []
    for seed, doc_id, position, length, shift in sorted(
        zip(*(column.tolist() for column in columns))
    ):
        source_doc_id, start = first_occurrences.setdefault(
            seed, (doc_id, position - shift)
        )
        if doc_id > source_doc_id:
            expected.append((doc_id, source_doc_id, position, start + shift, length))

    records_by_task = [
        make_seed_records(*(column[task::3] for column in columns)) for task in range(3)
    ]
    packed_seeds = pa.Table.from_batches(
        [
            batch
            for records in records_by_task
            for batch in partition_seeds([records], 5)
        ]
    )
    packed_hits = (
        find_first_occurrence_hits(spark.createDataFrame(packed_seeds), 5, 4)
        .toArrow()
        .sort_by("bucket")
    )
    buckets = list(iter_hits_by_bucket(packed_hits.to_batches()))
    actual = [
        hit
        for bucket in buckets
        for hit in zip(*(column.tolist() for column in bucket.values()))
    ]
    assert sorted(actual) == sorted(expected)
    assert sum(len(set(bucket["doc_id"])) for bucket in buckets) == len(
        {hit[0] for hit in expected}
    )
    assert len(packed_hits) <= 5 * 4
