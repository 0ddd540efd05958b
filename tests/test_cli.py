"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import uuid

from cinerank.__main__ import jobs, main
from cinerank.session import shared_dir


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "recommend_for_targets" in listed and "catalog_pages" in listed
    assert set(listed) == {n for n in jobs() if not n.startswith("_")}


def test_runs_a_job_into_parquet(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex}"
    main(["table_totals", base, "--out", out, "--master", "local[2]"])
    rows = {r["table_name"]: r["total"] for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"catalog_entries", "listing_feed", "accounts"}
