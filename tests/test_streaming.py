"""Streaming jobs: results after a stop and restart equal the batch results."""

import gzip
import os

import pytest
from gristmill.streaming.publish import (FILE_MANAGER, PLAIN_FILE_MANAGER,
                                         start_stream)


def _land(root, name, text, stamp, compress=False):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    with open(path, "wb") as f:
        f.write(gzip.compress(data) if compress else data)
    os.utime(path, (stamp, stamp))


def _run(query):
    query.awaitTermination()


def test_checkpoints_in_local_folders_avoid_a_process_per_file(spark, tmp_dir):
    class Writer:
        def start(self):
            return spark.conf.get(FILE_MANAGER, None)

    assert start_stream(spark, Writer(), f"{tmp_dir}/ck") == PLAIN_FILE_MANAGER
    assert spark.conf.get(FILE_MANAGER, None) is None
    spark.conf.set(FILE_MANAGER, "chosen.by.the.user")
    try:
        assert start_stream(spark, Writer(), f"{tmp_dir}/ck") == "chosen.by.the.user"
        assert spark.conf.get(FILE_MANAGER) == "chosen.by.the.user"
    finally:
        spark.conf.unset(FILE_MANAGER)
