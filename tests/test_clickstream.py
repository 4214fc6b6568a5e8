"""Clickstream jobs against their reference SQL, plus a brute-force check of the identity graph."""

import os
from collections import defaultdict

import pytest

from tillroll.plans import clickstream as K
from tillroll.plans import clickstream_sql as KS
from tests.oracle import assert_same, duck

CASES = {
    "ingest_web_events": (K.ingest_web_events, KS.INGEST_WEB_EVENTS_SQL),
    "quarantine_web_events": (K.quarantine_web_events, KS.QUARANTINE_WEB_EVENTS_SQL),
    "event_props_extract": (K.event_props_extract, KS.EVENT_PROPS_EXTRACT_SQL),
    "url_parameters": (K.url_parameters, KS.URL_PARAMETERS_SQL),
    "late_event_report": (K.late_event_report, KS.LATE_EVENT_REPORT_SQL),
    "sessionize_events": (K.sessionize_events, KS.SESSIONIZE_EVENTS_SQL),
    "session_summary": (K.session_summary, KS.SESSION_SUMMARY_SQL),
    "conversion_funnel": (K.conversion_funnel, KS.CONVERSION_FUNNEL_SQL),
    "last_touch_attribution": (K.last_touch_attribution, KS.LAST_TOUCH_ATTRIBUTION_SQL),
    "campaign_report": (K.campaign_report, KS.CAMPAIGN_REPORT_SQL),
    "search_terms": (K.search_terms, KS.SEARCH_TERMS_SQL),
    "product_engagement": (K.product_engagement, KS.PRODUCT_ENGAGEMENT_SQL),
    "bot_detection": (K.bot_detection, KS.BOT_DETECTION_SQL),
    "active_users": (K.active_users, KS.ACTIVE_USERS_SQL),
    "abandoned_carts": (K.abandoned_carts, KS.ABANDONED_CARTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0


def _components(devices, edges):
    """Union-find over devices and accounts (brute force)."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in devices:
        find(("d", d))
    for d, s in edges:
        a, b = find(("d", d)), find(("s", s))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        shoppers = [m[1] for m in members if m[0] == "s"]
        devs = [m[1] for m in members if m[0] == "d"]
        for d in devs:
            out[d] = (min(shoppers) if shoppers else None, len(devs), len(shoppers))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_graph_matches_union_find(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    clean = duck(base).sql(KS.CLEAN_EVENTS_SQL).fetchall()
    cols = [c for c in duck(base).sql(KS.CLEAN_EVENTS_SQL).columns]
    di, si = cols.index("device_id"), cols.index("shopper_id")
    devices = {r[di] for r in clean}
    edges = {(r[di], r[si]) for r in clean if r[si] is not None}
    expected = _components(devices, edges)
    got = {r.device_id: (r.person_id, r.component_devices, r.component_shoppers)
           for r in K.device_identity_graph(spark, base).collect()}
    assert got == expected


def test_sessions_do_not_depend_on_chunk_size(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    from tillroll.sources import ShopTables
    clean = K.clean_events(ShopTables(spark, base))
    cols = ["event_id", "session_no", "event_seq"]
    small = K.sessionized_from(clean, chunk_seconds=600).select(*cols)
    large = K.sessionized_from(clean, chunk_seconds=7 * 86400).select(*cols)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
