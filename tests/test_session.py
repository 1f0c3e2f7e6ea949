from __future__ import annotations

import os
import subprocess
import sys
from unittest import mock

import pytest

from kestrel import session as S


class _NoConf:
    def get(self, *args):
        return None


def _unset(sc):
    cls = type(sc)
    return [mock.patch.object(cls, "getCheckpointDir", lambda self: None),
            mock.patch.object(cls, "getConf", lambda self: _NoConf()),
            mock.patch.object(cls, "setCheckpointDir", lambda self, d: None)]


def test_configured_root_is_used(spark):
    assert S.checkpoint_root(spark) == spark.sparkContext.getConf().get(S.CHECKPOINT_CONF).rstrip("/")


def test_local_session_without_setting_gets_one_temp_root(spark):
    patches = _unset(spark.sparkContext)
    for p in patches:
        p.start()
    try:
        first, second = S.checkpoint_root(spark), S.checkpoint_root(spark)
    finally:
        for p in patches:
            p.stop()
    assert first == second


def test_cluster_session_without_setting_fails(spark):
    patches = _unset(spark.sparkContext) + [mock.patch.object(S, "_is_local", lambda s: False),
                                           mock.patch.dict(S._LOCAL_ROOTS, {}, clear=True)]
    for p in patches:
        p.start()
    try:
        with pytest.raises(RuntimeError):
            S.checkpoint_root(spark)
    finally:
        for p in patches:
            p.stop()


def test_run_dirs_are_unique(spark):
    assert S.new_run_dir(spark, "x") != S.new_run_dir(spark, "x")


def test_submitted_master_and_partitions_are_kept():
    code = ("from kestrel.session import build_session; s = build_session(); "
            "print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions')); s.stop()")
    submit = "--master local[2] --conf spark.sql.shuffle.partitions=64 pyspark-shell"
    done = subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit},
                          capture_output=True, text=True, timeout=120)
    assert done.stdout.split() == ["local[2]", "64"]
