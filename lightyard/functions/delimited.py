"""Parsers for delimited text columns: wave shaper responses and CSV connection plans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from lightyard.feeds import WAVE_SHAPER
from lightyard.functions.arrays import bind

# Each line of a wave shaper response has four tab-separated fields: frequency, attenuation, phase
# and port. Fields may be padded and quoted.
_PADDING = r"[^\S\t\n]"
_DECIMAL = r"[+-]?(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+|(?i:nan|inf(?:inity)?))"
_INTEGER = r"[+-]?[0-9]++"
_VALID_LINE = r"\t".join(
    rf'(?:{_PADDING}*+{number}{_PADDING}*+|"{_PADDING}*+{number}{_PADDING}*+")'
    for number in (_DECIMAL, _DECIMAL, _DECIMAL, _INTEGER)
)
_MALFORMED_LINE = rf"(?Udm)^(?!{_VALID_LINE}\r?$)(?:[^\t\n]*+\t){{3}}[^\t\n]*+$"
_IGNORED_CHARS = rf'(?U)"|{_PADDING}|[+-](?=[nN])'
_STRIPPED = r"(?sU)\A\s*+(.*\S)"

# A quote is only special at the start of a field. An unclosed quote runs to the end of the text.
_CSV_QUOTED = r'"((?:[^"]++|"")*+)"?+'
_CSV_FIELD = rf"(?:{_CSV_QUOTED})?+[^,\r\n]*+"
_CSV_RECORD = rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"


def read_spectrum(body: Column) -> Column:
    """Parse a tab-separated response and return the readings on active ports.

    Lines without exactly four fields are skipped. Returns null if any remaining line has an invalid
    number, even on a blocked port, because such a response cannot be trusted.
    """
    return bind(regexp_extract(body, _STRIPPED, 1), _read_stripped_spectrum)


def _read_stripped_spectrum(text: Column) -> Column:
    lines = split(regexp_replace(text, _IGNORED_CHARS, ""), "\n")
    rows = F.filter(
        transform(lines, lambda line: split(line, "\t")),
        lambda values: size(values) == len(WAVE_SHAPER.fields),
    )

    def parse_reading(values: Column) -> Column:
        fields = enumerate(WAVE_SHAPER.fields)
        return struct(
            *(values[index].try_cast(f.type).alias(f.name) for index, f in fields)
        )

    def filter_active(readings: Column) -> Column:
        all_ports_valid = forall(readings, lambda r: r["port_number"].isNotNull())
        return when(all_ports_valid, F.filter(readings, lambda r: r["port_number"] > 0))

    return when(
        ~text.rlike(_MALFORMED_LINE),
        bind(transform(rows, parse_reading), filter_active),
    )


def split_csv_records(text: Column) -> Column:
    """Split the contents of a CSV file into non-empty records, preserving quoted line breaks.

    Spark's CSV source applies one header to all files, and ``from_csv`` parses a single record with
    a fixed schema. Neither supports files that each have their own header.
    """
    return regexp_extract_all(text, lit(_CSV_RECORD), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and strip their enclosing quotes."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1)
    return transform(
        fields, lambda field: regexp_replace(field, rf"\A{_CSV_QUOTED}", "$1")
    )
