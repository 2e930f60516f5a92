"""Parsing assistant answers."""

from __future__ import annotations

from datetime import datetime

from cartwheel.operators.recommend import parse_recommendations


def test_parse_shapes(spark):
    # made-up assistant answers for the test
    texts = [
        (1, '{"recommended_products":[{"product_id":"P1","name":"A","category":"Denim","price":12.5,'
            '"reasoning":"fits"},{"product_id":"P2","price":"9.99"}],"reasoning":"overall"}'),
        (2, "not json"),
        (3, "{}"),
        (4, '```json\n{"recommended_products": []}\n```'),
        (5, '{\n  "recommended_products": [],\n  "reasoning": "none"\n}'),
    ]
    df = spark.createDataFrame([(i, "C1", datetime(2026, 12, 1), t) for i, t in texts],
                               "response_id bigint, customer_id string, requested_at timestamp, response_text string")
    rows = sorted(parse_recommendations(df).collect(), key=lambda r: (r.response_id, r.pos if r.pos is not None else -1))
    by = {}
    for r in rows:
        by.setdefault(r.response_id, []).append(r)
    first = by[1]
    assert [r.pos for r in first] == [0, 1] and first[0].price == 12.5 and first[1].price is None
    assert first[0].summary == "overall" and first[0].item_reasoning == "fits" and first[1].name is None
    assert by[2][0].parsed is False and by[2][0].raw_text == "not json"
    assert by[3][0].parsed and by[3][0].pos is None and by[3][0].raw_text is None
    assert by[4][0].parsed is False
    assert by[5][0].parsed and by[5][0].summary == "none" and by[5][0].pos is None
