import datetime as dt
from decimal import Decimal

from funnelkit.plans.scorecards import followup_scorecard


def test_consultant_listed_twice_on_a_shift_counts_once(spark):
    """Made-up staff: Ana stands twice on the morning roster and once on the afternoon's."""
    day = dt.date(2024, 7, 2)
    followups = spark.createDataFrame([("entries", "Ana", 3, day, day), ("comments", "Ana", 2, day, day)],
                                      "report string, consultant string, count long, report_start date, report_end date")
    sales = spark.createDataFrame([(1, "Ana", "Finalizado", dt.datetime(2024, 7, 2, 9), Decimal("10.00"))],
                                  "quote_id long, consultant string, status_label string, signed_at timestamp_ntz, net_value decimal(18,2)")
    roster = spark.createDataFrame([("consultoras", "Ana", "Z", "Manhã", "P"), ("consultoras", "Ana", "B", "Manhã", "G"), ("consultoras", "Ana", "Z", "Tarde", "P")],
                                   "sheet string, person string, store string, shift string, size string")
    found = sorted(tuple(r) for r in followup_scorecard(followups, sales, roster, dt.date(2024, 7, 1), dt.date(2024, 7, 31)).collect())
    ana, ten = ("Ana",), (3, 2, Decimal("10.00"), 1)
    double = (6, 4, Decimal("20.00"), 2)
    assert found == sorted([
        ("Manhã", *ana, "B", *ten), ("Tarde", *ana, "Z", *ten), ("Geral", *ana, "B", *ten), ("Geral", *ana, "Z", *ten),
        ("Manhã", "Total", "", *ten), ("Tarde", "Total", "", *ten), ("Geral", "Total", "", *double),
    ])
