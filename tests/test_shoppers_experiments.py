"""Shopper dimension and experiment read-outs.

The change-feed merge and its history are checked against a plain Python
replay of the feed; experiment statistics against reference SQL, with
p-values recomputed from the statistics.
"""

import math
import os
from collections import defaultdict

import pytest

from tillroll.functions.stats import chi2_1df_sf, normal_sf2, student_t_sf2
from tillroll.plans import experiments as X
from tillroll.plans import experiments_sql as XS
from tillroll.plans import shoppers as S
from tillroll.plans import shoppers_sql as SS
from tillroll.plans.shopper_table import shopper_cdc_merge
from tests.oracle import assert_same, duck, norm

FOLDERS = ["sf0.01", "odd"]


def _rows(con, sql):
    rel = con.sql(sql)
    return [dict(zip(rel.columns, r)) for r in rel.fetchall()]


def _key(v):
    return (v is not None, v)


def _feed(con):
    changes = {}
    for r in _rows(con, "SELECT * FROM shopper_updates"):
        k = tuple(_key(r[c]) for c in ["changed_at", "shopper_id", "op", "email", "country_code", "segment", "source"])
        if r["change_id"] not in changes or k > changes[r["change_id"]][0]:
            changes[r["change_id"]] = (k, r)
    per = defaultdict(list)
    for _, r in changes.values():
        per[r["shopper_id"]].append(r)
    for v in per.values():
        v.sort(key=lambda r: (r["changed_at"], r["change_id"]))
    return per


def _cc(v):
    return v.strip().upper() if v is not None else None


def replay(con):
    """Apply the feed to the snapshot one change at a time; returns (current, versions)."""
    snap = {r["shopper_id"]: r for r in _rows(con, "SELECT * FROM shoppers")}
    current, versions = {}, defaultdict(list)
    for sid, r in snap.items():
        current[sid] = {c: r[c] for c in ["email", "full_name", "country_code", "city", "segment", "signup_ts",
                                          "updated_at"]}
        versions[sid].append([r["updated_at"], None, r["email"], r["country_code"], r["segment"]])
    for sid, changes in _feed(con).items():
        by_instant = defaultdict(list)
        for c in changes:
            if sid in snap and c["changed_at"] <= snap[sid]["updated_at"]:
                continue
            by_instant[c["changed_at"]].append(c)
        for at in sorted(by_instant):
            applied = False
            for c in by_instant[at]:
                exists = sid in current
                if c["op"] == "delete":
                    if exists:
                        del current[sid]
                        applied = True
                elif c["op"] == "update" and not exists:
                    continue
                else:
                    if not exists:
                        current[sid] = {k: None for k in ["email", "full_name", "country_code", "city", "segment",
                                                          "signup_ts"]}
                    for f in ["email", "country_code", "segment"]:
                        if c[f] is not None:
                            current[sid][f] = c[f]
                    current[sid]["updated_at"] = at
                    applied = True
            if not applied:
                continue
            if versions[sid] and versions[sid][-1][1] is None:
                versions[sid][-1][1] = at
            if sid in current:
                cur = current[sid]
                versions[sid].append([at, None, cur["email"], cur["country_code"], cur["segment"]])
    cur_rows = {(sid, v["email"], v["full_name"], _cc(v["country_code"]), v["city"], v["segment"], v["signup_ts"],
                 v["updated_at"]) for sid, v in current.items()}
    ver_rows = {(sid, i + 1, e, _cc(cc), seg, a, b, b is None)
                for sid, vs in versions.items() for i, (a, b, e, cc, seg) in enumerate(vs)}
    return cur_rows, ver_rows


def _spark_set(df):
    return {tuple(norm(x) for x in r) for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_cdc_merge_and_history_match_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    cur, ver = replay(duck(base))
    assert _spark_set(shopper_cdc_merge(spark, base)) == {tuple(norm(x) for x in r) for r in cur}
    assert _spark_set(S.shopper_history_scd2(spark, base)) == {tuple(norm(x) for x in r) for r in ver}


def test_cdc_merge_is_idempotent(spark, data_root):
    base = os.path.join(data_root, "odd")
    from tillroll.sources import ShopTables
    t = ShopTables(spark, base)
    once = S.cdc_merge_from(t.shoppers, t.shopper_updates)
    # Re-applying the same feed to the merged table changes nothing.
    again = S.cdc_merge_from(once.select(*[c for c in t.shoppers.columns if c in once.columns],
                                         ).join(t.shoppers.select("shopper_id", "birth_year", "marketing_opt_in"),
                                                "shopper_id", "left"), t.shopper_updates)
    cols = ["shopper_id", "email", "country_code", "segment", "updated_at"]
    assert once.select(*cols).exceptAll(again.select(*cols)).count() == 0


SQL_CASES = {
    "shopper_email_duplicates": (S.shopper_email_duplicates, SS.SHOPPER_EMAIL_DUPLICATES_SQL),
    "shopper_validation": (S.shopper_validation, SS.SHOPPER_VALIDATION_SQL),
    "shopper_cdc_merge": (shopper_cdc_merge, SS.SHOPPER_CDC_MERGE_SQL),
    "shopper_history_scd2": (S.shopper_history_scd2, SS.SHOPPER_HISTORY_SCD2_SQL),
    "shopper_360": (S.shopper_360, SS.SHOPPER_360_SQL),
    "ab_assignments_clean": (X.ab_assignments_clean, XS.AB_ASSIGNMENTS_CLEAN_SQL),
    "ab_daily_cumulative": (X.ab_daily_cumulative, XS.AB_DAILY_CUMULATIVE_SQL),
    "ab_guardrails": (X.ab_guardrails, XS.AB_GUARDRAILS_SQL),
    "ab_segment_breakdown": (X.ab_segment_breakdown, XS.AB_SEGMENT_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = SQL_CASES[name]
    assert assert_same(job(spark, base), duck(base), sql) > 0


STAT_CASES = {
    "ab_conversion_test": (X.ab_conversion_test, XS.AB_CONVERSION_STATS_SQL,
                           lambda r: None if r["z"] is None else normal_sf2(r["z"])),
    "ab_revenue_test": (X.ab_revenue_test, XS.AB_REVENUE_STATS_SQL,
                        lambda r: None if r["t"] is None else student_t_sf2(r["t"], r["df"])),
    "ab_sample_ratio_check": (X.ab_sample_ratio_check, XS.AB_SAMPLE_RATIO_STATS_SQL,
                              lambda r: chi2_1df_sf(r["chi2"])),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STAT_CASES))
def test_statistics(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql, p_of = STAT_CASES[name]
    df = job(spark, base)
    stat_cols = [c for c in df.columns if c not in ("p_value", "srm")]
    assert assert_same(df.select(*stat_cols), duck(base), sql) > 0
    for r in df.collect():
        d = r.asDict()
        expected = p_of(d)
        if expected is None:
            assert d["p_value"] is None
        else:
            assert math.isclose(d["p_value"], expected, rel_tol=1e-9, abs_tol=1e-12)


def test_tail_probabilities_known_values():
    assert math.isclose(normal_sf2(1.959964), 0.05, rel_tol=1e-5)
    assert math.isclose(chi2_1df_sf(3.841459), 0.05, rel_tol=1e-5)
    # Student t with 10 degrees of freedom: two-sided 5% critical value 2.228139.
    assert math.isclose(student_t_sf2(2.228139, 10), 0.05, rel_tol=1e-5)
    assert math.isclose(student_t_sf2(0.0, 7.5), 1.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bootstrap_interval_brackets_observed_difference(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = X.ab_bootstrap_interval(spark, base).collect()
    assert rows
    for r in rows:
        assert r.n_boot == 200
        assert r.ci_low <= r.ci_high
        assert r.ci_low - 1e-9 <= r.diff <= r.ci_high + 1e-9
