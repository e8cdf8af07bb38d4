"""What became of each archive that the manifest lists."""

from datetime import datetime

from ledgerflow.plans.ingest import archive_states


def test_archive_states(spark):
    urls = ["loaded", "empty", "failed", "missing"]
    manifest = spark.createDataFrame([(u, f"{u}.zip") for u in [*urls, "loaded"]], "url string, file_name string")
    requests = spark.createDataFrame(
        [(1, "loaded"), (2, "loaded"), (3, "empty"), (4, "failed"), (5, None), (6, "elsewhere"), (7, "missing")],
        "response_id bigint, manifest_url string",
    )
    day = [datetime(2024, 1, d) for d in range(1, 8)]
    responses = spark.createDataFrame(
        [(1, 200, day[1]), (2, 500, day[2]), (3, 200, day[3]), (4, None, day[4]), (5, 200, day[5]), (6, 200, day[6])],
        "response_id bigint, status int, fetched_at timestamp_ntz",
    )
    audit = spark.createDataFrame([(1, 9, True), (3, 0, True), (5, 9, True), (6, 9, True)], "response_id bigint, n_rows bigint, loaded boolean")
    rows = archive_states(manifest, requests, responses, audit).collect()
    assert {r.url: (r.n_responses, r.last_fetched_at, r.state) for r in rows} == {
        "loaded": (2, day[2], "loaded"),
        "empty": (1, day[3], "incomplete"),
        "failed": (1, day[4], "failed"),
        "missing": (0, None, "missing"),
    }
    assert len(rows) == 4
