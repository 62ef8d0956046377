"""Streaming jobs equal their batch counterparts, across batch splits and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from hearthscope import streaming as st
from hearthscope.operators import enrichment as en
from hearthscope.plans import queries as q
from hearthscope.plans import reference_sql as r
from hearthscope.sources.tables import read_table
from tests.conftest import assert_same, normalized


def _landing(spark, data_dir, name, files):
    """Copy a table into a landing folder as ``files`` separate Parquet files."""
    folder = tempfile.mkdtemp(prefix=f"hs-{name}-")
    read_table(spark, data_dir, name).repartition(files).write.mode("overwrite").parquet(f"{folder}/in")
    return f"{folder}/in", folder


def test_streaming_queries_match_reference(spark, odd):
    for name in ("streaming_app_usage_totals", "streaming_connection_type_totals",
                 "streaming_latest_affluence", "streaming_dual_sim_devices"):
        assert_same(getattr(q, name)(spark, odd), getattr(r, f"{name.upper()}_SQL"), odd)


def test_latest_affluence_resumes_after_stop(spark, odd):
    source, work = _landing(spark, odd, "affluence", 6)
    parts = sorted(p for p in os.listdir(source) if p.endswith(".parquet"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    # The first run sees half of the files and stops; the second resumes from the checkpoint
    # after the rest have landed.
    for name in parts[:3]:
        shutil.copy(os.path.join(source, name), landing)
    st.run_latest_affluence(st.read_stream(spark, landing, "affluence", max_files_per_trigger=2), table, ckpt)
    seen = spark.read.parquet(*(os.path.join(landing, name) for name in parts[:3]))
    assert normalized(st.read_latest_table(spark, table).collect()) == normalized(en.latest_affluence(seen).collect())
    for name in parts[3:]:
        shutil.copy(os.path.join(source, name), landing)
    st.run_latest_affluence(st.read_stream(spark, landing, "affluence", max_files_per_trigger=2), table, ckpt)
    expected = en.latest_affluence(read_table(spark, odd, "affluence"))
    assert normalized(st.read_latest_table(spark, table).collect()) == normalized(expected.collect())
    # two versions of one row per device are all that is stored, after four batches and on every later run
    devices = expected.count()
    assert spark.read.parquet(f"{table}/a", f"{table}/b").where("ifa IS NOT NULL").count() <= 2 * devices
    st.run_latest_affluence(st.read_stream(spark, landing, "affluence"), table, ckpt)
    assert st.read_latest_table(spark, table).count() == devices


def test_retried_batch_of_latest_affluence(spark, odd):
    """A batch that runs again after its result was written leaves the same table."""
    source, work = _landing(spark, odd, "affluence", 4)
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    feed = lambda: st.read_stream(spark, source, "affluence", max_files_per_trigger=1)
    st.run_latest_affluence(feed(), table, ckpt)
    expected = normalized(st.read_latest_table(spark, table).collect())
    last = max(os.listdir(f"{ckpt}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    st.run_latest_affluence(feed(), table, ckpt)
    assert normalized(st.read_latest_table(spark, table).collect()) == expected


def test_totals_and_dual_sim_with_many_batches(spark, odd):
    landing, work = _landing(spark, odd, "app_usage", 5)
    feed = st.read_stream(spark, landing, "app_usage", max_files_per_trigger=1)
    st.run_totals(st.app_usage_totals(feed), f"{work}/totals", f"{work}/ckpt")
    assert_same(spark.read.parquet(f"{work}/totals"), r.STREAMING_APP_USAGE_TOTALS_SQL, odd)

    tel_landing, tel_work = _landing(spark, odd, "telco", 4)
    feed = st.read_stream(spark, tel_landing, "telco", max_files_per_trigger=1)
    st.run_dual_sim(feed, f"{tel_work}/dual", f"{tel_work}/ckpt")
    got = st.read_dual_sim_table(spark, f"{tel_work}/dual")
    expected = en.dual_sim_devices(en.weighted_connections(read_table(spark, odd, "telco")))
    assert normalized(got.collect()) == normalized(expected.collect())
    # Rerunning on the same checkpoint processes nothing new and changes nothing.
    st.run_dual_sim(st.read_stream(spark, tel_landing, "telco", max_files_per_trigger=1),
                    f"{tel_work}/dual", f"{tel_work}/ckpt")
    again = st.read_dual_sim_table(spark, f"{tel_work}/dual")
    assert normalized(again.collect()) == normalized(expected.collect())
    assert spark.read.parquet(f"{tel_work}/dual").where(F.col("sims") < 2).count() == 0
