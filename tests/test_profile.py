"""Aggregates without reference SQL, checked against their stated bounds."""

import bisect

from solwind.plans import jobs
from solwind.sources.ingest import read_clean


def test_approximate_p95_rank_error_is_bounded(spark, small_dir):
    approx = {r["location_id"]: r for r in jobs.site_p95_approx(spark, small_dir).collect()}
    values = {}
    for r in read_clean(spark, small_dir).select("location_id", "solar_power_kw", "wind_power_kw").collect():
        values.setdefault(r["location_id"], []).append(r)
    for site, rows in values.items():
        for col, out in (("solar_power_kw", "p95_solar_kw"), ("wind_power_kw", "p95_wind_kw")):
            vals = sorted(r[col] for r in rows if r[col] is not None)
            got = approx[site][out]
            if not vals:
                assert got is None
                continue
            m = len(vals)
            lo, hi = bisect.bisect_left(vals, got), bisect.bisect_right(vals, got) - 1
            target = 0.95 * (m - 1)
            # The value covers ranks lo..hi; its distance from the exact rank.
            off = 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert off <= 0.01 * m + 1
            assert vals[0] <= got <= vals[-1]
