"""Rendered-page extraction by tree structure, crawl lists and plan shape."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from touchline.operators.nested import PAGES_AT_ONCE, PIECE, _batch_extractor, candidates_of_page, in_pieces, whole_pages
from touchline.plans import jobs
from touchline.site import DEFAULT_SITE

# A made-up rendered result page: each result row nests a card table.
PAGE = """
<html><body><a href="/x/profil/spieler/1">outside any row</a>
<table class="items"><tbody>
<tr class="odd"><td><table class="inline"><tr>
  <td><img src="p.png" title="Portrait" alt=" "></td>
  <td><a href="/ana-lima/profil/spieler/11"></a><a href="/ana-lima/profil/spieler/11">Ana  Lima</a></td>
  </tr><tr><td>DF</td></tr></table></td>
  <td><img title="Brazil" alt="BRA"><a href="/club-a/startseite/verein/5">Club A</a></td>
  <td class="hauptlink rechts">â‚¬1.50m</td>
</tr>
<tr><td><a href="https://profiles.test/bo/profil/spieler/12">Bo</a></td>
  <td class="rechts hauptlink">-</td><td class="rechts hauptlink">&euro;700k</td></tr>
<tr><td><a href="/c/profil/spieler/13">Cy</a><a href="/c/profil/spieler/13">Cy again</a></td></tr>
</tbody></table></body></html>
"""


def test_nested_rows_labels_and_values():
    got = candidates_of_page("https://profiles.test/schnellsuche/ergebnis/schnellsuche?query=x", PAGE)
    assert got == [
        (0, "Ana  Lima", "https://profiles.test/ana-lima/profil/spieler/11", ["Portrait", "Brazil", "BRA", "Club A"], "€1.50m"),
        (1, "Bo", "https://profiles.test/bo/profil/spieler/12", [], "€700k"),
        (2, "Cy", "https://profiles.test/c/profil/spieler/13", [], ""),
    ]


def test_rendered_pages_are_read_a_few_at_a_time():
    pages = pa.RecordBatch.from_pylist([{"request_key": str(n), "url": "https://example.org/", "html": PAGE} for n in range(2 * PAGES_AT_ONCE + 1)])
    parts = list(_batch_extractor(DEFAULT_SITE)([pages]))
    each = len(candidates_of_page("https://example.org/", PAGE))
    assert [part.num_rows for part in parts] == [each * PAGES_AT_ONCE, each * PAGES_AT_ONCE, each]


def test_fetch_backlog(spark, odd):
    snaps = pd.read_parquet(f"{odd}/search_snapshots.parquet")
    latest = snaps.sort_values(["fetched_at", "snapshot_id"]).drop_duplicates(["request_key", "tier"], keep="last")
    failed = {(r["request_key"], r["tier"]): isinstance(r["error"], str) for r in latest.to_dict("records")}
    pending = jobs.pending_rows(spark, odd).toPandas()
    counts = pending.groupby("request_key").size()
    want = {}
    for key, n in counts.items():
        p, f = failed.get((key, "primary")), failed.get((key, "fallback"))
        if p is None or p:
            want[(key, "primary")] = ("missing" if p is None else "failed", n)
        if p is not None and (f is None or f):
            want[(key, "fallback")] = ("missing" if f is None else "failed", n)
    got = {(r["request_key"], r["tier"]): (r["reason"], r["rows"]) for r in jobs.fetch_backlog(spark, odd).collect()}
    assert got == want


def test_reconcile_candidates(spark, odd):
    prof = pd.read_parquet(f"{odd}/player_profiles.parquet").set_index("profile_id")
    got = {(r["request_key"], r["tier"], r["pos"]): (r["profile_id"], r["reason"]) for r in jobs.reconcile_candidates(spark, odd).collect()}
    want = {}
    import re

    for c in jobs.extract_candidates(spark, odd).collect():
        m = re.match(r".*/profil/spieler/([0-9]+)", c["url"])
        pid = int(m.group(1)) if m else None
        if pid not in prof.index:
            reason = "unknown_profile"
        elif c["name"].strip() != prof.at[pid, "display_name"].strip():
            reason = "name"
        elif (c["value_raw"] or "").strip() != (prof.at[pid, "value_raw"] or "").strip():
            reason = "value"
        else:
            continue
        want[(c["request_key"], c["tier"], c["pos"])] = (pid, reason)
    assert got == want


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_product_or_row_at_a_time_python(spark, odd):
    for job in (jobs.resolve_rows, jobs.catalog_pairs, jobs.match_catalog, jobs.apply_updates, jobs.escalation_list):
        plan = _plan(job(spark, odd))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_scans_prune_columns(spark, odd):
    df = jobs.pending_rows(spark, odd)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,player:string,squad:string>" in plan


def test_pages_reach_python_in_short_pieces(spark):
    """Rows are short, however long a page is, and the pages come out as they were."""
    texts = ["", "a\n", "é😀\r\n" * PIECE, "x" * PIECE, PAGE * 50]
    pages = [(str(n), None if n % 2 else "https://example.org/", texts[n % 5]) for n in range(PAGES_AT_ONCE + 7)]
    cut = in_pieces(spark.createDataFrame(pages, "request_key string, url string, html string").coalesce(1)).toArrow()
    assert max(len(piece or "") for piece in cut["piece"].to_pylist()) == PIECE
    # Batches may end inside a page.
    found = list(whole_pages(iter(cut.to_batches(max_chunksize=3))))
    assert [part.num_rows for part in found] == [PAGES_AT_ONCE, 7]
    assert [tuple(row.values()) for part in found for row in part.to_pylist()] == pages
