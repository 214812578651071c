"""Parse and render the XML that fiber switches use to report and accept cross-connects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    forall,
    format_string,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from lightyard.feeds import FIBER_SWITCH
from lightyard.functions.arrays import bind
from lightyard.functions.numbers import integer_text

# The command payload that a switch accepts.
PAYLOAD_FORMAT = "<cross-connects>%s</cross-connects>"
PAIR_FORMAT = "<pair><ingress>%s</ingress><egress>%s</egress></pair>"

_SCHEMA = "pair array<struct<ingress:array<string>,egress:array<string>>>, _corrupt_record string"
_KNOWN_TAG_LOOKAHEAD = r"(?=(?:pair|ingress|egress)[\s/>])"
# Tags that `from_xml`, which is case-insensitive, would incorrectly match to a schema field.
_AMBIGUOUS_TAG = rf"<(/?)(?=(?iu:pair|ingress|egress|_corrupt_record)[\s/>])(?!{_KNOWN_TAG_LOOKAHEAD})"

_XML_MISC = r"\s++|(?><!--.*?-->)|(?><\?.*?\?>)"
_PROLOG = rf"(?s)\A(\uFEFF?(?:{_XML_MISC}|<!DOCTYPE[^\[>]*+(?>\[.*?\]\s*+>|>))*+)"
_ROOT_TAG = rf"""{_PROLOG}<([^\s/>]++)((?:[^"'/>]++|"[^"]*+"|'[^']*+')*+)"""
_DOCUMENT = rf"{_ROOT_TAG}(?:/>|>(.*)</\2\s*+>)(?:{_XML_MISC})*+\z"
_DECLARATION = r"""\sxmlns(?::[^\s=]++)?\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
_DECLARED_PREFIX = r"\sxmlns:([^\s=]++)"
_USED_PREFIX = r"[<\s]([^\s:=<]++):"
_BUILT_IN_PREFIXES = ["xml", "xmlns"]
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_START_TAG = (
    rf"""(?s)<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>|(<[^!/](?:[^"'>]++|{_QUOTED})*+)"""
)

# The layout of nearly all documents: only pairs of plain integers, all with the same prefix.
_PLAIN_DOCUMENT = (
    r'\A(?:<\?xml version="1\.0"\?>)?+\s*+<([a-z]\w*+:|)cross-connects'
    r'(?: xmlns(?::[a-z]\w*+)?+="[\w:/.-]*+")?+>'
    r"(?:\s*+<\1pair>\s*+<\1ingress>\d{1,9}+</\1ingress>"
    r"\s*+<\1egress>\d{1,9}+</\1egress>\s*+</\1pair>)*+"
    r"\s*+</\1cross-connects>\s*+\z"
)
_PLAIN_NAMESPACE = (
    r'<(?:(\w++):cross-connects xmlns:\1|cross-connects xmlns)="([^"]*+)"'
)


def read_pairs(document: Column, namespace: Column | None = None) -> Column:
    """The root's ``pair`` children as ``(port_in, port_out)``, in document order.

    With ``namespace``, only elements in it count, under whichever prefix the root binds to it.
    The result is null if the document is not well-formed or a pair lacks an integer port.
    """
    # Fast path: a document that matches the plain layout is guaranteed to be well-formed, and a
    # regex extracts its ports in a fifth of the time that the XML parser takes.
    is_plain = document.rlike(_PLAIN_DOCUMENT)
    normalized = document
    if namespace is not None:
        is_plain &= regexp_extract(document, _PLAIN_NAMESPACE, 2) == namespace
        normalized = _normalize_namespace(document, namespace)
    ingress, egress = (
        regexp_extract_all(document, lit(rf"{tag}>(\d++)")).cast("array<int>")
        for tag in ("ingress", "egress")
    )
    extracted_pairs = arrays_zip(ingress, egress).cast(
        f"array<{FIBER_SWITCH.element_type}>"
    )
    return when(is_plain, extracted_pairs).otherwise(bind(normalized, _parse_pairs))


def _parse_pairs(document: Column) -> Column:
    def extract_valid_pairs(parsed: Column) -> Column:
        pairs = transform(
            coalesce(parsed["pair"], array()),
            lambda pair: struct(
                integer_text(get(pair["ingress"], 0)).alias("port_in"),
                integer_text(get(pair["egress"], 0)).alias("port_out"),
            ),
        )
        well_formed = parsed.isNotNull() & parsed["_corrupt_record"].isNull()
        return when(
            well_formed & _all_prefixes_declared(document),
            bind(pairs, _null_if_incomplete),
        )

    sanitized = regexp_replace(
        _enforce_single_root(document), _AMBIGUOUS_TAG, "<$1lookalike-"
    )
    return bind(from_xml(sanitized, _SCHEMA), extract_valid_pairs)


def _null_if_incomplete(pairs: Column) -> Column:
    return when(forall(pairs, has_both_ports), pairs)


def has_both_ports(pair: Column) -> Column:
    return pair["port_in"].isNotNull() & pair["port_out"].isNotNull()


def _all_prefixes_declared(document: Column) -> Column:
    tags = array_join(regexp_extract_all(document, lit(_START_TAG)), "")

    def check_prefixes(names: Column) -> Column:
        used = regexp_extract_all(names, lit(_USED_PREFIX))
        declared = regexp_extract_all(names, lit(_DECLARED_PREFIX))
        return size(array_except(used, concat(declared, lit(_BUILT_IN_PREFIXES)))) == 0

    return bind(regexp_replace(tags, _QUOTED, ""), check_prefixes)


def _enforce_single_root(document: Column) -> Column:
    """Make ``from_xml`` reject content after the root element, which it would otherwise ignore.

    The first and last tags are given a distinct name, so they match only if one element spans the
    document. Text that does not end with its root's end tag becomes null.
    """
    renamed = regexp_replace(document, _DOCUMENT, "$1<sole-root$3>$4</sole-root>")
    return when(document.rlike(_DOCUMENT), renamed)


def _normalize_namespace(document: Column, namespace: Column) -> Column:
    """Rename tags so exactly those in ``namespace`` are unprefixed, as ``from_xml`` requires."""
    declarations = regexp_extract_all(
        regexp_extract(document, _ROOT_TAG, 3), lit(_DECLARATION), 0
    )
    prefixes = transform(
        F.filter(
            declarations,
            lambda d: regexp_extract(d, r"""(?s)["'](.*).""", 1) == namespace,
        ),
        lambda d: regexp_extract(d, r"xmlns:?([^\s=]*)", 1),
    )

    def rename_tags(bound_prefixes: Column) -> Column:
        prefix_pattern = array_join(array_remove(bound_prefixes, ""), r"\E|\Q")
        masked_document = when(array_contains(bound_prefixes, ""), document).otherwise(
            regexp_replace(document, f"<(/?){_KNOWN_TAG_LOOKAHEAD}", "<$1foreign-")
        )
        tag_pattern = concat(
            lit(r"<(/?)(?:\Q"), prefix_pattern, lit(rf"\E):{_KNOWN_TAG_LOOKAHEAD}")
        )
        return when(prefix_pattern == "", masked_document).otherwise(
            regexp_replace(masked_document, tag_pattern, lit("<$1"))
        )

    return bind(F.filter(prefixes, lambda prefix: ~prefix.contains("\\")), rename_tags)


def render_pair(port_in: Column, port_out: Column) -> Column:
    return format_string(PAIR_FORMAT, port_in, port_out)


def render_payload(fragments: Column) -> Column:
    """Wrap an array of XML fragments from :func:`render_pair` in a command payload."""
    return format_string(PAYLOAD_FORMAT, array_join(fragments, ""))
