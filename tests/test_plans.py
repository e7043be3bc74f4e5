"""Physical plans: pushed filters, pruned columns, broadcast of bounded sides, no Python in JVM-only jobs."""

from quarry.plans import books, orders, radio, retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_stats_stay_on_the_jvm(spark, sf001):
    plan = _plan(orders.order_symbol_stats(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_english_filter_reaches_the_scan(spark, sf001):
    plan = _plan(books.top_content_words(spark, sf001))
    assert "EqualTo(lang,en)" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_k_keys_pushed_into_catalogue_scan(spark, sf001):
    plan = _plan(retail.top_products(spark, sf001))
    assert "In(product_id" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_range_lookup_is_an_equi_join(spark, sf001):
    plan = _plan(radio.callsign_countries(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan
