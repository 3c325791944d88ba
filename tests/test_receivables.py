import datetime as dt
from decimal import Decimal

from funnelkit.plans.receivables import aging


def test_worked_example(spark):
    """Made-up payments of one store: part paid, overpaid, not due, cancelled and undated."""
    rows = [(100, 40, False, "2024-12-30", None), (50, 60, True, "2024-10-02", None), (30, None, False, "2025-01-05", "Finalizado"),
            (20, None, True, "2024-01-01", None), (999, None, False, "2024-01-01", "Cancelado"), (7, None, False, None, None)]
    amount = lambda x: None if x is None else Decimal(x)
    day = lambda x: None if x is None else dt.datetime.fromisoformat(x)
    payments = spark.createDataFrame(
        [("A", "Pix", amount(a), amount(p), paid, day(d), status) for a, p, paid, d, status in rows],
        "store string, method string, amount decimal(18,2), paid_amount decimal(18,2), is_paid boolean, due_at timestamp_ntz, quote_status string",
    )
    (row,) = aging(payments, dt.date(2024, 12, 31)).collect()
    assert tuple(row) == ("A", "Pix", 5, 207, 120, 30, 60, 0, -10, 0, 7)
