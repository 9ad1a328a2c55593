"""One case per enforcement rule: shape choice, defaults, conversions, rejects."""

import pytest

from feedforge.operators import enforce as E
from tests.helpers import landing_rows

G, D, K, X = "neo4j-tx-topic", "mongo-tx-topic", "redis-tx-topic", "legacy-tx-topic"

# Every payload below, the deliberately corrupt ones included, is made up for the test.

ACCEPTED = [
    ("graph", G, '{"payload":{"start":{"id":"u"},"end":{"id":"m"},"properties":{"amount":5.5}}}', ("u", "m", 5.5)),
    ("graph no wrapper", G, '{"start":{"id":"u"},"end":{"id":"m"},"properties":{"amount":5.5}}', ("u", "m", 5.5)),
    ("document", D, '{"tx_id":"t","user":{"id":"u"},"merchant":{"name":"m"},"amount":5.5}', ("u", "m", 5.5)),
    ("document flat fallback", D, '{"user":{},"user_id":"u","merchant_id":"m","amount":5.5}', ("u", "m", 5.5)),
    ("nested key wins", D, '{"user":{"id":"u"},"user_id":"x","merchant":{"id":"m"}}', ("u", "Unknown", 0.0)),
    ("key-value", K, '{"user_id":"u","merchant_id":"m","amount":5.5,"velocity_flag":"false"}', ("u", "m", 5.5)),
    ("unknown topic", X, '{"user_id":"u","merchant_id":"m","amount":-5}', ("u", "m", -5.0)),
    ("graph marker beats topic", D, '{"tx_id":"t","amount":9,"payload":{"start":{"id":"u"}}}', ("u", "Unknown", 0.0)),
    ("null marker counts", K, '{"tx_id":null,"user":{"id":"u"},"amount":1}', ("u", "Unknown", 1.0)),
    ("document without marker", K, '{"user":{"id":"u"},"merchant":{"name":"m"},"amount":1}', ("Unknown", "Unknown", 1.0)),
    ("flat body on graph topic", G, '{"user_id":"u","merchant_id":"m","amount":1}', ("Unknown", "Unknown", 0.0)),
    ("empty object", K, "{}", ("Unknown", "Unknown", 0.0)),
    ("key case", K, '{"USER_ID":"u"}', ("Unknown", "Unknown", 0.0)),
    ("null id no fallback", D, '{"user":{"id":null},"user_id":"u"}', ("None", "Unknown", 0.0)),
    ("integer and empty id", K, '{"user_id":42,"merchant_id":""}', ("42", "", 0.0)),
    ("numeric text", K, '{"amount":" 12.5 "}', ("Unknown", "Unknown", 12.5)),
    ("exponent text", K, '{"amount":"10.54e0"}', ("Unknown", "Unknown", 10.54)),
    ("boolean amount", K, '{"amount":true}', ("Unknown", "Unknown", 1.0)),
    ("false amount", K, '{"amount":false}', ("Unknown", "Unknown", 0.0)),
    ("duplicate key last wins", K, '{"amount":1,"amount":2}', ("Unknown", "Unknown", 2.0)),
    ("unread container", K, '{"user":"x","user_id":"u"}', ("u", "Unknown", 0.0)),
    ("boolean id", K, '{"user_id":true}', ("true", "Unknown", 0.0)),
    ("white space around", K, ' \n{"user_id":"u"}\t ', ("u", "Unknown", 0.0)),
    ("unicode kept", D, '{"tx_id":"t","merchant":{"name":"  Caf\\u00e9 東 "}}', ("Unknown", "  Café 東 ", 0.0)),
]

REJECTED = [
    ("null amount", K, '{"amount":null}', E.BAD_AMOUNT),
    ("dollar amount", K, '{"amount":"$5"}', E.BAD_AMOUNT),
    ("java suffix amount", K, '{"amount":"1d"}', E.BAD_AMOUNT),
    ("array amount", K, '{"amount":[1]}', E.BAD_AMOUNT),
    ("object amount", K, '{"amount":{"v":1}}', E.BAD_AMOUNT),
    ("infinite text", K, '{"amount":"inf"}', E.BAD_AMOUNT),
    ("nan text", K, '{"amount":"NaN"}', E.BAD_AMOUNT),
    ("overflowing number", K, '{"amount":1e999}', E.BAD_AMOUNT),
    ("underscore amount", K, '{"amount":"1_000"}', E.BAD_AMOUNT),
    ("null wrapper", K, '{"payload":null,"user_id":"u"}', E.BAD_CONTAINER),
    ("scalar container", D, '{"user":"u","user_id":"u"}', E.BAD_CONTAINER),
    ("null merchant", D, '{"merchant":null}', E.BAD_CONTAINER),
    ("scalar start", G, '{"payload":{"start":"u"}}', E.BAD_CONTAINER),
    ("array root", K, "[1]", E.NOT_OBJECT),
    ("null root", K, "null", E.NOT_OBJECT),
    ("number root", K, "7", E.NOT_OBJECT),
    ("string root", K, '"text"', E.NOT_OBJECT),
    ("truncated", K, '{"amount":', E.INVALID_JSON),
    ("single quotes", K, "{'amount':1}", E.INVALID_JSON),
    ("trailing text", K, '{"amount":1} junk', E.INVALID_JSON),
    ("trailing bracket", K, '{"amount":1}] junk', E.INVALID_JSON),
    ("two values", K, '{"amount":1} {"amount":2}', E.INVALID_JSON),
    ("bare NaN", K, '{"amount":NaN}', E.INVALID_JSON),
    ("empty text", K, "", E.INVALID_JSON),
    ("sql null", K, None, E.NULL_PAYLOAD),
]


@pytest.fixture(scope="module")
def results(spark):
    cases = ACCEPTED + REJECTED
    df = E.enforce(landing_rows(spark, [(t, p) for _, t, p, _ in cases]))
    by_offset = {r.source_offset: r for r in df.collect()}
    assert len(by_offset) == len(cases)
    return {case[0]: by_offset[i] for i, case in enumerate(cases)}


@pytest.mark.parametrize("name,topic,payload,expected", ACCEPTED, ids=[c[0] for c in ACCEPTED])
def test_accepted(results, name, topic, payload, expected):
    row = results[name]
    assert row.reject_reason is None
    assert (row.user_id, row.merchant_id, row.amount) == expected


@pytest.mark.parametrize("name,topic,payload,reason", REJECTED, ids=[c[0] for c in REJECTED])
def test_rejected(results, name, topic, payload, reason):
    row = results[name]
    assert row.reject_reason == reason
    assert row.user_id is None and row.amount is None


def test_no_row_lost(spark):
    rows = [(t, p) for _, t, p, _ in ACCEPTED + REJECTED]
    df = E.enforce(landing_rows(spark, rows))
    assert E.accepted(df).count() == len(ACCEPTED)
    assert E.rejected(df).count() == len(REJECTED)
