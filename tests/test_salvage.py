"""Recovering the completely read part of broken JSON lines."""

import json

from blockscope.functions.salvage import salvage_record


def test_truncated_string_drops_only_the_unfinished_field():
    line = '{"annotations":{"platform":"android"},"probe_cc":"IR","measurement_start_time":"2021-09-14 19:1'
    assert json.loads(salvage_record(line)) == {"annotations": {"platform": "android"}, "probe_cc": "IR"}


def test_nested_object_keeps_its_complete_members():
    line = '{"a":"q","test_keys":{"x":"1","y":'
    assert json.loads(salvage_record(line)) == {"a": "q", "test_keys": {"x": "1"}}


def test_number_cut_at_the_end_is_dropped_but_literals_are_kept():
    assert json.loads(salvage_record('{"a":1,"b":0.46')) == {"a": 1}
    assert json.loads(salvage_record('{"t":true,"n":nul')) == {"t": True}


def test_numbers_keep_their_source_text():
    assert salvage_record('{"a":1.50,"b":') == '{"a":1.50}'


def test_non_objects_give_an_empty_record():
    for line in ["<html>502</html>", "null}", "\x00\x1f\x8b", '"text"']:
        assert salvage_record(line) == "null"


def test_broken_array_gives_its_first_record():
    assert json.loads(salvage_record('[{"a":"e1"},{"a":"e2"')) == {"a": "e1"}


def test_trailing_garbage_keeps_the_whole_object():
    assert json.loads(salvage_record('{"a":"x"} junk')) == {"a": "x"}


def test_null_passes_through():
    assert salvage_record(None) is None
