"""Signature verification and strict payload parsing. All keys and payloads are synthetic or taken from RFC 4231."""

import json
import random

from pyspark.sql import functions as F

from authrisk import Settings
from authrisk.operators import signed
from authrisk.plans import guards
from authrisk.sources.inputs import Inputs
from authrisk.sources.store import Store
from tests.brute_force.basics import REPORT_BITS, read_report
from tests.compare import assert_rows_equal, collect_column
from tests.made_up import SIGNING_KEYS, make_signed_record
from tests.running import get_executed_plan, table

BASE_JSON_FIELDS = f'"timestamp_unix":5,"device_hash":{2**64 - 1},"ip_hash":0,"geo_hash":{2**32 - 1},"failed_attempts":255'

WELL_FORMED_TEMPLATES = [
    "{%s}",
    ' \r\n\t{ %s , "user_id" : 9223372036854775808 }\n',
    '{%s,"user_id":null,"User_ID":"7","end_mark":"x"}',
    '{"user_id":"7",%s,"user_id":7}',
    '{%s,"user_id":7,"user_id":null}',
    '{%s,"\\u0075ser_id":7}',
    '{%s,"trace":[{"user_id":-0,"hop":-0.5e-0}],"agent":"a:\\"1\\" -0 é \\ud800","9":"\\\\"}',
    '{%s,"trace":"' + "x" * 200_000 + '"}',
]
INVALID_NUMBERS = (
    r'"7" "\u0037" "" "null" -0 -1 7.0 7e0 1E400 07 +7 true [7] {} NaN'.split()
)
MALFORMED_TEMPLATES = [
    *(
        f'{{%s,"user_id":{number}}}'
        for number in [*INVALID_NUMBERS, str(2**64), "9" * 50]
    ),
    '{%s,"failed_attempts":256}',
    '{%s,"ip_hash":4294967296}',
    '{%s,"geo_hash":null}',
    '{%s,"user_id":7,"user_id":"7"}',
    "[{%s}]",
    "{%s",
    "{%s,}",
    "{%s} and more",
    "{%s}{}",
    '{%s},{"end_mark":""}]',
    "{%s}]",
    "\ufeff{%s}",
    "{%s,'a':1}",
    '{%s,"a":"\t"}',
    '{%s,"a":-01}',
    '{%s,"a":Infinity}',
    "{%s/**/}",
]


def classify_payloads(spark, payloads):
    records_df = table(
        spark,
        "signed_records",
        [make_signed_record(seq, payload) for seq, payload in enumerate(payloads)],
    )
    reports_df = signed.parse_reports(
        signed.verify_signatures(
            records_df, table(spark, "signing_keys", SIGNING_KEYS.items())
        )
    )
    return signed.classify_reports(reports_df, signed.get_first_deliveries(reports_df))


def classify_by_brute_force(payloads):
    logins = map(read_report, payloads)
    return [
        {
            "seq": seq,
            "status": "accepted" if login else "malformed",
            **(login or dict.fromkeys(REPORT_BITS)),
        }
        for seq, login in enumerate(logins)
    ]


def test_verifies_rfc_4231_test_vectors(spark):
    keys = [("jefe", b"Jefe"), ("long", b"\xaa" * 131)]
    short_key_hmac = bytes.fromhex(
        "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"
    )
    long_key_hmac = bytes.fromhex(
        "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54"
    )
    records = [
        (1, "jefe", b"what do ya want for nothing?", short_key_hmac),
        (
            2,
            "long",
            b"Test Using Larger Than Block-Size Key - Hash Key First",
            long_key_hmac,
        ),
        (3, "jefe", b"what do ya want for nothing?", short_key_hmac + b"\0"),
        (4, "jefe", b"what do ya want for nothing?", short_key_hmac.hex().encode()),
        (5, "Jefe", None, short_key_hmac),
        (6, "jefe", None, short_key_hmac),
    ]
    verified_df = signed.verify_signatures(
        table(spark, "signed_records", records), table(spark, "signing_keys", keys)
    )
    assert collect_column(verified_df, "status") == [
        "valid",
        "valid",
        "mismatch",
        "mismatch",
        "unknown_key",
        "incomplete",
    ]


def test_payload_must_be_single_json_object_with_unsigned_integer_fields(spark):
    payloads = [
        (template % BASE_JSON_FIELDS).encode()
        for template in WELL_FORMED_TEMPLATES + MALFORMED_TEMPLATES
    ]
    payloads += [
        b"",
        b"null",
        b"7",
        b"{}",
        payloads[0][:-1] + b',"a":"\xff"}',
        payloads[0].decode().encode("utf-16-le"),
    ]
    expected = classify_by_brute_force(payloads)
    assert [row["seq"] for row in expected if row["status"] == "accepted"] == list(
        range(len(WELL_FORMED_TEMPLATES))
    )
    assert_rows_equal(classify_payloads(spark, payloads), expected)


def test_fuzzed_payloads_match_strict_reference_parser(spark):
    rng, payloads = random.Random(0), set()
    valid_payload = json.dumps(
        {"agent": 'a "1"', **dict.fromkeys(REPORT_BITS, 10), "trace": [{"hop": -0.5}]}
    ).encode()
    while len(payloads) < 6000:
        mutated = bytearray(valid_payload)
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(mutated) + 1)
            mutated[offset : offset + rng.randrange(3)] = rng.choices(
                b'"\\{}[],:-+.e019 u\n\0\xc3', k=rng.randrange(3)
            )
        payloads.add(bytes(mutated))
    assert_rows_equal(
        classify_payloads(spark, sorted(payloads)),
        classify_by_brute_force(sorted(payloads)),
    )


def test_signing_keys_do_not_leak_into_query_plans_or_outputs(
    spark, awkward_dir, tmp_path
):
    secret = SIGNING_KEYS["short"]
    inputs = Inputs(spark, awkward_dir)
    store = Store(spark, tmp_path)
    key_encodings = [
        bytes(byte ^ pad for byte in secret).hex().upper() for pad in (0, 0x36, 0x5C)
    ]
    plan = get_executed_plan(
        signed.verify_signatures(
            inputs.read("signed_records"), inputs.read("signing_keys")
        )
    )
    assert not any(
        encoded_key in plan for encoded_key in [*key_encodings, secret.decode()]
    )

    guards.guarded_login_scoring(inputs, store, Settings())
    for table_name in store.snapshot().tables:
        output_df = store.read(table_name)
        for column_name in (
            name
            for name, data_type in output_df.dtypes
            if data_type in ("binary", "string")
        ):
            assert output_df.where(
                F.hex(column_name).rlike("|".join(key_encodings))
            ).isEmpty()
