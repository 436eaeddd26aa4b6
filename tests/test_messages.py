"""Tests for JSON messages and topics. Malformed messages are synthetic."""

import json
from math import inf, nan

import pytest
from sondeline.jobs.quarantine import quarantine_messages
from sondeline.schema import MEASUREMENT_COLUMNS
from sondeline.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests.builders import messages, samples, values

DECODING_CASES = {
    b'{"depth":8300.1,"r15p":2}': (8300.099609375, 2),
    b'{"DEPTH":1,"r15p":2,"other":{"depth":3}}': (None, 2),
    b'{"depth":"1.5","r15p":2}': (None, 2),
    b'{"depth":"NaN","r15p":"Infinity"}': (None, None),
    b'{"depth":Infinity,"r15p":-Infinity}': (inf, -inf),
    b'{"depth":1e39,"r15p":1e-50}': (inf, 0),
    b'{"d\\u0065pth":1,"note":"\\"}\\\\"}\n': (1, None),
    b'{"depth":1,"end":true} x': (None, None),
    b'{"depth":1}{"r15p":2}': (None, None),
    b'{"depth":1,}': (None, None),
    b'{"depth":1,"note":"\xff"}': (None, None),
    b'{"depth":1,"r15p":': (None, None),
    b"{'depth':1}": (None, None),
    b'[{"depth":1}]': (None, None),
    b"": (None, None),
    None: (None, None),
}


def test_messages_are_split_into_accepted_and_quarantine_with_original_bytes(
    spark, tmp_path
):
    valid_payload = json.dumps(dict.fromkeys(MEASUREMENT_COLUMNS, 1)).encode()
    rows = [
        dict(msg_value=valid_payload),
        dict(msg_value=b"\xff"),
        dict(msg_value=valid_payload, msg_key=None),
    ]
    accepted, quarantine = quarantine_messages(
        messages(spark, rows), f"{tmp_path}/sorted"
    )
    assert values(accepted, "msg_offset", "msg_value") == [(0, valid_payload)]
    assert values(quarantine, "reason", "msg_value") == [
        ("no_key", valid_payload),
        ("not_object", b"\xff"),
    ]


@pytest.mark.parametrize(
    ("address", "kind"), [("kafka://a:1", KafkaTopic), ("/x", FolderTopic)]
)
def test_open_topic_infers_type_from_address(spark, address, kind):
    assert isinstance(open_topic(spark, address), kind)
