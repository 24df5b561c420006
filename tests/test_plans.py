"""Physical plans: cleaning stays narrow and pushed down, no Python in the hot path."""

from lodgeline.plans.cleaning import clean_frame, error_frame
from lodgeline.plans.enrich import enrich_bookings
from lodgeline.sources.files import read_source
from lodgeline.tables import BOOKINGS, CUSTOMERS, HOTELS


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_narrow_and_pushed_down(spark, sf001):
    hotels = read_source(spark, sf001, "hotels")
    p = plan(clean_frame(hotels, HOTELS))
    assert "Exchange" not in p
    assert "IsNotNull(city)" in p and "Not(EqualTo(star_rating,0))" in p
    for spec in (HOTELS, CUSTOMERS, BOOKINGS):
        raw = read_source(spark, sf001, spec.name)
        for df in (clean_frame(raw, spec), error_frame(raw, spec)):
            p = plan(df)
            assert "Exchange" not in p
            assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_star_join_broadcasts_hotels_only(spark, sf001):
    src = {t: read_source(spark, sf001, t) for t in ("hotels", "customers", "bookings")}
    enriched = enrich_bookings(clean_frame(src["bookings"], BOOKINGS), clean_frame(src["customers"], CUSTOMERS),
                               clean_frame(src["hotels"], HOTELS))
    p = enriched._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in p and "BuildRight" in p
    assert "PythonUDF" not in p
