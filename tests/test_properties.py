"""Order- and split-independence of the merges, on generated change sequences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream.plans.carts import cart_changes, cart_rows, merge_cart_changes
from shopstream.sources.change_feed import parse_changes
from tests.feeds import change, feed

DAY = 1762358400000

update = st.fixed_dictionaries({
    "id": st.integers(1, 3),
    "t": st.integers(0, 50),
    "sku_name": st.one_of(st.none(), st.sampled_from(["p", "q", "r"])),
    "sku_num": st.one_of(st.none(), st.integers(0, 9)),
})


def _values(updates):
    return [change(i + 1, "cart_info", "u", {"id": u["id"], "sku_name": u["sku_name"], "sku_num": u["sku_num"]},
                   {"id": u["id"]}, ts_ms=DAY + u["t"], pos=i) for i, u in enumerate(updates)]


def _expected(updates):
    """Latest non-null value per column by (event time, position); zero default for counts."""
    out = {}
    for pos, u in sorted(enumerate(updates), key=lambda p: (p[1]["t"], p[0])):
        row = out.setdefault(u["id"], {"sku_name": None, "sku_num": None, "ts_ms": None})
        if u["sku_name"] is not None:
            row["sku_name"] = u["sku_name"]
        row["sku_num"] = u["sku_num"] if u["sku_num"] is not None else 0
        row["ts_ms"] = DAY + u["t"]
    return {k: (v["sku_name"], v["sku_num"], v["ts_ms"]) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(updates=st.lists(update, min_size=1, max_size=12), cut=st.integers(0, 12), seed=st.randoms())
def test_cart_merge_ignores_order_and_batch_splits(spark, updates, cut, seed):
    values = _values(updates)
    shuffled = values[:]
    seed.shuffle(shuffled)
    whole = merge_cart_changes(cart_changes(parse_changes(feed(spark, shuffled))))
    first = merge_cart_changes(cart_changes(parse_changes(feed(spark, shuffled[:cut]))))
    later = cart_changes(parse_changes(feed(spark, shuffled[cut:])))
    split = merge_cart_changes(later, first)
    want = _expected(updates)
    for df in (whole, split):
        got = {r.id: (r.sku_name, r.sku_num, r.ts_ms) for r in cart_rows(df).collect()}
        assert got == want
