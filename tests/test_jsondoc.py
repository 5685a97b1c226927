"""The per-document parser, cleaner and describers on hand-written documents."""

import pytest

from lineyard.functions import jsondoc
from lineyard.functions.documents import ANALYSIS_FIELDS, analyze_text


def parsed(text):
    ok, err, doc = jsondoc.parse(text)
    assert ok, err
    return doc


def test_first_value_is_taken_and_rest_ignored():
    assert jsondoc.dumps(parsed('{"a":1} trailing junk')) == '{"a":1}'
    assert jsondoc.root_type(parsed("null")) == "null"


def test_strict_json_errors():
    for bad in ["NaN", "{'a': 1}", '{"a": "x\ty"}', '{"a": 1', "", "[1,"]:
        ok, err, doc = jsondoc.parse(bad)
        assert not ok and err and doc is None


def test_duplicate_keys_last_wins_in_its_position():
    assert jsondoc.dumps(parsed('{"a":1,"b":2,"a":3}')) == '{"b":2,"a":3}'


def test_numbers_keep_their_text():
    assert jsondoc.dumps(parsed('{"x": 1.10, "y": 1e3, "z": -0}')) == '{"x":1.10,"y":1e3,"z":-0}'


def test_base64_rules():
    assert jsondoc.printable_base64("SGVsbG8=") == "Hello"
    assert jsondoc.printable_base64("SGVsbG8") == "Hello"       # missing padding accepted
    assert jsondoc.printable_base64("SGVsb") is None           # one dangling symbol
    assert jsondoc.printable_base64("QQ=") is None             # wrong padding
    assert jsondoc.printable_base64("abc") is None             # under four characters
    assert jsondoc.printable_base64("a_b!") is None            # outside the alphabet
    assert jsondoc.printable_base64("SGVs bG8=") == "Hello"    # white space removed
    assert jsondoc.printable_base64("1234") is not None        # plain words decode too
    assert jsondoc.printable_base64("AAAAAAAA") is None        # binary bytes


def test_only_root_headers_are_decoded():
    doc = parsed('{"headers":{"a":"SGVsbG8=","n":5,"b":true,"o":{"c":"SGVsbG8="}},'
                 '"body":{"headers":{"a":"SGVsbG8="}},"header":{"a":"SGVsbG8="}}')
    doc, slots, _, _ = jsondoc.clean(doc)
    assert [s[0] for s in slots] == ["a"]
    assert jsondoc.dumps(doc) == ('{"headers":{"a":"Hello","n":5,"b":true,"o":{"c":"SGVsbG8="}},'
                                  '"body":{"headers":{"a":"SGVsbG8="}},"header":{"a":"SGVsbG8="}}')
    doc, slots, _, _ = jsondoc.clean(parsed('{"headers":"SGVsbG8="}'))
    assert slots == [("", "SGVsbG8=", "Hello", "Hello")]


def test_unicode_cleaning_counts_code_units():
    doc, _, changed, replaced = jsondoc.clean(parsed('{"k\\u0000":["\\u0000x","\\ud800","😀",{"e":"\\ud83d\\ude00"}]}'))
    assert changed == 4 and replaced == 1 + 1 + 2 + 2
    assert jsondoc.dumps(doc) == '{"k\\u0000":["�x","�","��",{"e":"��"}]}'
    doc, _, changed, _ = jsondoc.clean(parsed('"\\u0000"'))
    assert changed == 0


def test_leaves_come_from_the_two_header_objects_only():
    doc = parsed('{"trace":{"id":7},"headers":{"lang":"fr","retry":[{"n":1}],"age":-2.50},'
                 '"header":{"a":{"b":{"c":null}},"z":""}}')
    assert jsondoc.header_leaves(doc) == [
        ("headers.lang", "lang", "string", "fr", False, False),
        ("headers.age", "age", "number", "-2.50", False, False),
        ("header.a.b.c", "c", "null", None, True, False),
        ("header.z", "z", "string", "", False, True)]
    for root in ('"header"', '[{"header":{"a":1}}]', '{"headers":"plain"}', '{"Header":{"a":1}}'):
        assert jsondoc.header_leaves(parsed(root)) == []


@pytest.mark.parametrize("levels", [1_100, 20_000])
def test_nesting_has_no_limit(levels):
    text = '{"timestamp":5.0,"k":' + '[{"a":1.50,"b":' * levels + '"\\u0000"' + "}]" * levels + "} rest"
    result = dict(zip([f.name for f in ANALYSIS_FIELDS], analyze_text(text)))
    assert result["is_parsed"] and result["depth"] == 2 * levels + 1 and result["leaves"] == levels + 2
    assert result["cleaned_json"] == text[:-5].replace("\\u0000", "\ufffd")
    assert result["event"]["timestamp_text"] == "5.0"
    assert not jsondoc.parse(text[:-9])[0]


@pytest.mark.parametrize("text", ['{"a":[1,-2.5e3,true,null,"x\\n"],"b":{},"a":[]}', "[ ]", " 5", '[1,]', '{"a"}', '{"a":1', "[01]", "tru"])
def test_both_parsers_agree(text):
    try:
        nested = jsondoc.dumps(jsondoc._parse_nested(text))
    except ValueError:
        nested = None
    ok, _, doc = jsondoc.parse(text.lstrip())
    assert nested == (jsondoc.dumps(doc) if ok else None)


def test_depth_and_leaves():
    assert jsondoc.depth_and_leaves(parsed("5")) == (0, 1)
    assert jsondoc.depth_and_leaves(parsed("{}")) == (1, 0)
    assert jsondoc.depth_and_leaves(parsed('{"a":[1,{"b":[]}],"c":null}')) == (4, 2)


def test_annotate_paths():
    doc = parsed('{"Auth":{"t":["SGVsbG8="]},"x":{"headers":{"h":"SGVsbG8="}},"plain":"SGVsbG8="}')
    assert jsondoc.annotate_base64(doc) == [("Auth.t[0]", "SGVsbG8=", "Hello"), ("x.headers.h", "SGVsbG8=", "Hello")]


@pytest.mark.parametrize("text", ["5", '"a"', "{}", '{"a":[1,{"b":[]}],"c":null}', '{"a":' * 3000 + "[1,true]" + "}" * 3000])
def test_one_walk_gives_text_and_shape(text):
    doc = parsed(text)
    assert jsondoc.described(doc) == (text, *jsondoc.depth_and_leaves(doc))


@pytest.mark.parametrize("value, storable", [
    ("plain", True), ("\\u0142\\n", True), ("ł", True), ("\\u0000", False), ("\\ud800", False), ("\\uDe00", False), ("😀", False)])
def test_texts_without_unstorable_characters_are_told_apart(value, storable):
    text = f'{{"a":"{value}"}}'
    assert jsondoc.is_storable(text) == storable
    assert (jsondoc.clean(parsed(text))[3] == 0) == storable


def test_decoded_headers_are_cleaned_in_storable_texts():
    text = '{"headers":{"a":"8J+YgCBoZWxsbw=="},"b":"x"}'
    doc, slots, changed, replaced = jsondoc.clean(parsed(text), jsondoc.is_storable(text))
    assert (changed, replaced, slots[0][3]) == (1, 2, "�� hello")
    assert jsondoc.dumps(doc) == '{"headers":{"a":"�� hello"},"b":"x"}'
