"""Test the text parsers against Python's reference parsers. All malformed inputs are synthetic."""

import csv
import io
import json
import random
import re
from datetime import datetime
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, lit, size, struct, transform

from lightyard.feeds import FIBER_SWITCH, WAVE_SHAPER
from lightyard.functions import delimited, envelopes, markup, numbers, times
from lightyard.operators import logs
from lightyard.plans import files
from tests.odd_fleet import payload
from tests.support import START_TIME, assert_rows, table

NAMESPACE = "urn:example:switch"
PAIR = "<pair><ingress>1</ingress><egress>17</egress></pair>"


def evaluate_expression(spark, expression, inputs, input_type="string"):
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"place int, input {input_type}"
    )
    return [
        row[1] for row in sorted(df.select("place", expression(col("input"))).collect())
    ]


def normalize_value(value):
    """Convert Rows and lists to nested lists, replacing NaN with a string so it compares equal."""
    if isinstance(value, (list, tuple)):
        return [normalize_value(item) for item in value]
    return "NaN" if value != value else value


def assert_matches_reference(
    spark, expression, reference_fn, inputs, input_type="string"
):
    for text, actual in zip(
        inputs, evaluate_expression(spark, expression, inputs, input_type)
    ):
        assert normalize_value(actual) == normalize_value(reference_fn(text)), repr(
            text
        )


def generate_corrupted_variants(text, alphabet, count=1500):
    """Return every prefix of `text`, plus copies with one or two random character edits."""
    rng = random.Random(0)
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(variant) + 1)
            suffix = variant[index + rng.randint(0, 1) :]
            variant = variant[:index] + rng.choice(["", *alphabet]) + suffix
        variants.append(variant)
    return variants


def generate_case_variants(text):
    """Return copies that change the case of one letter or name (first two or all occurrences)."""
    variants = [text[:i] + text[i].swapcase() + text[i + 1 :] for i in range(len(text))]
    for name in set(re.findall(r"[A-Za-z_]{3,}", text)):
        variants += [
            text.replace(name, new, n)
            for new in (name.title(), name.upper())
            for n in (2, -1)
        ]
    return variants


def generate_moved_bracket_variants(text):
    """Return copies with one brace or bracket moved in front of each comma in turn."""
    variants = []
    for bracket in re.finditer(r"[][{}]", text):
        rest = text[: bracket.start()] + text[bracket.end() :]
        variants += [
            rest[:i] + bracket[0] + rest[i:] for i in range(len(rest)) if rest[i] == ","
        ]
    return variants


def as_port(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip()):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def test_integer_text(spark):
    texts = [
        " +3 ",
        "03",
        "-2",
        "\t7\r\n",
        "3.0",
        "1_0",
        "1 2",
        "",
        "+",
        "٣",
        "0x1",
        None,
    ]
    limits = ["2147483647", "2147483648", "-2147483648", "0" * 30 + "5"]
    assert_matches_reference(spark, numbers.integer_text, as_port, texts + limits)


def test_floor_divide_is_exact_for_large_and_negative_values(spark):
    values = [0, 9, 10, -1, -10, -11, 2**63 - 1, -(2**63)]
    assert_matches_reference(
        spark,
        lambda v: numbers.floor_divide(v, 10),
        lambda v: v // 10,
        values,
        "bigint",
    )


def test_epoch_seconds_round_to_the_microsecond(spark):
    cases = {
        "1710037800.0000014": datetime(2024, 3, 10, 2, 30, 0, 1),
        "1.7100378000000016E9": datetime(2024, 3, 10, 2, 30, 0, 2),
        "-0.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
        **dict.fromkeys(["1e30", "999999999999", "NaN", "1,5", "true", "", None]),
    }
    assert_matches_reference(spark, times.from_epoch_seconds, cases.get, list(cases))


def test_message_keys(spark):
    cases = {b"17": 17, b"007": 7, b"9223372036854775807": 2**63 - 1}
    cases |= dict.fromkeys(
        [b"9223372036854775808", b"-1", b"+1", b" 1", b"1\n", b"", b"\xff", None], 0
    )
    assert_matches_reference(
        spark, envelopes.read_key, cases.get, list(cases), "binary"
    )


@pytest.mark.parametrize(
    "feed", [FIBER_SWITCH, WAVE_SHAPER], ids=lambda feed: feed.kind
)
def test_envelope_parsing_matches_json_module(spark, feed):
    def coerce_value(value, data_type):
        if data_type == "int":
            return value if type(value) is int and -(2**31) <= value < 2**31 else None
        return float(value) if type(value) in (int, float) else None

    def parse_with_python(value):
        try:
            envelope = json.loads(value.decode())
        except ValueError:
            envelope = None
        if not isinstance(envelope, dict) or not isinstance(
            envelope.get("profile"), list
        ):
            return [isinstance(envelope, dict), None]
        elements = [e if isinstance(e, dict) else {} for e in envelope["profile"]]
        return [
            True,
            [
                [coerce_value(e.get(f.name), f.type) for f in feed.fields]
                for e in elements
            ],
        ]

    def parse_with_spark(value):
        envelope = envelopes.read_envelope(value, feed.element_type)
        fields = transform(
            envelope["profile"], lambda e: struct(*(e[f.name] for f in feed.fields))
        )
        return struct(envelope.isNotNull(), fields)

    valid_json = (
        '{"profile": [{"port_in": 1, "port_out": 17, "frequency": 193.1, "phase": NaN}, null, '
        '{"port_number": 2, "attenuation": -1e2, "tag": {"a": [1]}}], "timestamp": 1710037800.5}'
    )
    edge_cases = [
        '{"profile": [5, "x", [1], {"port_in": "3", "port_out": 2.0, "frequency": "NaN"}]}',
        '{"profile": [{"port_in": 2147483648, "PORT_OUT": 1, "phase": -Infinity}]}',
        '{"profile": {"port_in": 1}}',
        "{'profile': []}",
        '{"profile":[{"port_in":1,"port_out":17}]},"timestamp":1715000000',
        '{"profile": []},"complete":true}',
        '{"profile": []}],"complete":true}',
        json.dumps(
            {"profile": [json.dumps({"port_in": 1, "phase": 2}), "\\", {"port_in": 3}]}
        ),
        '{"profile": ["{\\u0022port_in\\u0022: 1}", {"port\\u005fin": 2, "ph\\"ase": 1}]}',
        '{"profile": [[{"port_in": 1, "phase": 2}], 7]}',
        *("{} {}", "{} x", "[{}]", "42", "null", " {} "),
    ]
    edge_cases += generate_case_variants(valid_json) + generate_moved_bracket_variants(
        valid_json
    )
    values = [
        text.encode()
        for text in edge_cases
        + generate_corrupted_variants(valid_json, '{}[]",:. 0e\\x')
    ]
    assert_matches_reference(
        spark,
        parse_with_spark,
        parse_with_python,
        [*values, b'{"note": "\xff"}'],
        "binary",
    )


def pairs_by_element_tree(document):
    try:
        children = list(ElementTree.fromstring(document))
    except ElementTree.ParseError:
        return None
    pairs = [
        [
            as_port(child.findtext(f"{{{NAMESPACE}}}{side}"))
            for side in ("ingress", "egress")
        ]
        for child in children
        if child.tag == f"{{{NAMESPACE}}}pair"
    ]
    return None if any(None in pair for pair in pairs) else pairs


def test_xml_response_parsing_matches_element_tree(spark):
    def make_xml(content):
        return f'<cross-connects xmlns="{NAMESPACE}">{content}</cross-connects>'

    prefixed = PAIR.replace("<", "<n:").replace("<n:/", "</n:")
    documents = [
        make_xml(""),
        make_xml(PAIR * 2),
        make_xml(f"<standby>{PAIR}</standby><!-- {PAIR} -->text{PAIR}<?note x?>"),
        make_xml(
            "<pair a='1'><egress> +2\n</egress><ingress>1</ingress><ingress>9</ingress></pair>"
        ),
        make_xml("<pair><ingress><![CDATA[4]]></ingress><egress>&#53;</egress></pair>"),
        make_xml(f"{PAIR}<pair/>"),
        make_xml(PAIR.replace("17", "17.0")),
        make_xml(PAIR.replace("17", "2147483647")),
        make_xml(PAIR.replace("17", "2147483648")),
        make_xml(f"{PAIR}<tag>a & b</tag>"),
        make_xml(PAIR) + "junk",
        make_xml(PAIR) * 2,
        make_xml(PAIR) + "\n<!-- end -->\n",
        '<?xml version="1.0" encoding="UTF-8"?>\n<!-- <x> --><!DOCTYPE c>'
        + make_xml(PAIR),
        ' <?xml version="1.0"?>' + make_xml(PAIR),
        f"<state note='a>b/' xmlns = '{NAMESPACE}'>{PAIR}</state >",
        f'<state xmlns="{NAMESPACE}"/>',
        f'<n:cross-connects xmlns:n="{NAMESPACE}">{prefixed}</n:cross-connects>',
        f'<cross-connects xmlns:n="{NAMESPACE}">{PAIR}</cross-connects>',
        f'<c xmlns:n="{NAMESPACE}">{PAIR}{prefixed}</c>',
        f'<c xmlns="{NAMESPACE}" xmlns:m="{NAMESPACE}" xmlns:n="{NAMESPACE}">{PAIR}{prefixed}</c>',
        f'<c xmlns="{NAMESPACE}" xmlns:n="urn:example:other">{PAIR}{prefixed}</c>',
        f'<n:c xmlns="{NAMESPACE}">{PAIR}</n:c>',
        make_xml(prefixed),
        payload([(1, "x")], ' xmlns="urn:example:other"'),
        payload([(1, 17)]),
        " \n",
        make_xml(f"{PAIR}<PAIR/><_corrupt_record>x</_corrupt_record>"),
        make_xml(PAIR.replace("<ingress>", "<Ingress>9</Ingress><ingress>")),
        f'<c xmlns="urn:other" xmlns:n="{NAMESPACE}">{PAIR.replace("pair", "Pair")}{prefixed}</c>',
        make_xml(PAIR.replace("<pair>", '<pair x:a="1">')),
        make_xml(
            PAIR.replace(
                "<pair>", '<pair xmlns:x="urn:x" x:a="1" xml:lang="en" b=" y:c=">'
            )
        ),
        make_xml(f"<xml:note/>{PAIR}<note>see x:y</note>"),
        *generate_case_variants(make_xml(PAIR * 2)),
        *generate_corrupted_variants(make_xml(PAIR * 2), '<>/"& x1'),
    ]
    assert_matches_reference(
        spark,
        lambda d: markup.read_pairs(d, lit(NAMESPACE)),
        pairs_by_element_tree,
        documents,
    )


def test_large_inputs_are_not_truncated(spark):
    count = 30_000
    documents = [payload([(1, 2)] * count), payload([(" 1", 2)] * count)]
    assert evaluate_expression(
        spark, lambda d: size(markup.read_pairs(d)), documents
    ) == [count, count]
    body = "193.1\t2\t0\t1\n" * count
    assert evaluate_expression(
        spark, lambda b: size(delimited.read_spectrum(b)), [body]
    ) == [count]
    text = '"' + 'a""' * count + '"' + ",b" * count
    assert evaluate_expression(
        spark, lambda t: size(delimited.split_csv_fields(t)), [text]
    ) == [count + 1]
    assert evaluate_expression(
        spark, lambda t: size(delimited.split_csv_records(t)), [text]
    ) == [1]


def test_spectrum_parsing_matches_python_numeric_parsing(spark):
    def parse_with_python(body):
        lines = [line.split("\t") for line in re.split(r"\r?\n", body.strip())]
        unquoted = [
            [re.sub(r'(?s)\A"(.*)"\Z', r"\1", v) for v in line] for line in lines
        ]
        try:
            readings = [
                [*map(float, line[:3]), as_port(line[3])]
                for line in unquoted
                if len(line) == 4
            ]
            return [reading for reading in readings if reading[3] > 0]
        except (TypeError, ValueError):
            return None

    valid_tsv = (
        '193.1\t2.5\t0\t1\r\n"193.2"\t -NaN \t1e2\t"+2"\n\n'
        "193.3\tinf\t.5\t0\n# note\n1.\t2\t3\t4\t\n"
    )
    edge_cases = [f"{number}\t2\t3\t1" for number in ("1.5d", "0x1p3", "-Infinity")]
    edge_cases += [f"1\t2\t3\t{port}" for port in ("1.0", "99999999999")]
    assert_matches_reference(
        spark,
        delimited.read_spectrum,
        parse_with_python,
        edge_cases + generate_corrupted_variants(valid_tsv, '\t\n\r" .e-+1n'),
    )


def test_plan_parsing_matches_csv_module(spark):
    valid_csv = 'note,source_port,"destination_port"\r\n"a,""b""\nc",1," +17"\n\n,2\nx,3,19,more\n'
    duplicate_column_csv = "source_port,destination_port,source_port\n1,2,3"
    texts = [
        duplicate_column_csv,
        *generate_corrupted_variants(valid_csv, '",\n 1', count=600),
    ]
    expected = []
    for plan_id, text in enumerate(texts):
        header, *records = [
            r for r in csv.reader(io.StringIO(text, newline="")) if r
        ] or [[]]
        column_indices = {name: index for index, name in enumerate(header)}
        if {"source_port", "destination_port"} <= column_indices.keys():
            for record_no, record in enumerate(records, 1):
                fields = dict(enumerate(record))
                ports = (
                    as_port(fields.get(column_indices[n]))
                    for n in ("source_port", "destination_port")
                )
                expected.append((plan_id, record_no, *ports))
    plans_df = table(
        spark, "plan_files", [(i, 1, START_TIME, text) for i, text in enumerate(texts)]
    )
    records = files.plan_records(files.parse_files(plans_df))
    assert_rows(records.select("plan_id", "record_no", "port_in", "port_out"), expected)


def test_log_records_and_markers(spark):
    prefix = "2024-03-10 02:30:00,250 - INFO - "
    valid_cases = {
        "Start Retrieving: poll": ("Start", "poll", None),
        "Finish Retrieving: poll from hall B from väst ": (
            "Finish",
            "poll",
            "hall B from väst ",
        ),
        "Start Retrieving: poll now": (None, None, None),
        "start retrieving: poll": (None, None, None),
        " waiting - no reply\r": (None, None, None),
        "": (None, None, None),
    }
    malformed_lines = [
        prefix.replace("03-10", "02-30"),
        prefix.replace("02:30:00", "24:00:00"),
        prefix.replace("02:30:00", "02:30:60"),
        prefix.replace("INFO", "Info"),
        prefix[:-1],
        f" {prefix}",
    ]
    texts = [prefix + message for message in valid_cases] + malformed_lines
    lines_df = table(
        spark, "controller_logs", [("a.log", i, 1, t) for i, t in enumerate(texts)]
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    assert_rows(
        logs.with_poll_fields(logs.records(lines_df)).drop(
            *logs.LINE_KEY, "controller_id"
        ),
        [
            (timestamp, "INFO", message, *fields)
            for message, fields in valid_cases.items()
        ],
    )
    assert_rows(
        logs.unparsed_lines(lines_df).select("line_text"),
        [(text,) for text in malformed_lines],
    )
