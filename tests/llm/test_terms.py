"""Tests for the common term lookup. All terms are synthetic."""

from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from hoplake.llm.terms import CommonTermLookup


def make_common_terms(terms):
    return CommonTermLookup(pa.array(terms, pa.string()), pa.repeat(1.0, len(terms)))


@pytest.mark.parametrize(
    "listed", [slice(0), slice(1), slice(None, None, 2), slice(1, None, 2), slice(None)]
)
def test_lookup_requires_exact_byte_match(listed):
    parts = product(range(20), ["", "\x00", "b", "é"], range(20))
    terms = sorted(
        {
            "a" * prefix_len + middle + "a" * suffix_len
            for prefix_len, middle, suffix_len in parts
        }
    )
    lookup = make_common_terms(terms[listed])
    index_by_term = {term: index for index, term in enumerate(terms[listed])}
    query_terms = pa.array(terms * 20, pa.large_string())[3:]
    assert lookup.entries(query_terms).tolist() == [
        index_by_term.get(term, -1) for term in query_terms.to_pylist()
    ]
    assert len(lookup.entries(query_terms[:0])) == 0


def test_lookup_does_not_scan_all_common_terms(monkeypatch):
    original_index_in, scan_sizes = pc.index_in, []

    def spy_index_in(values, value_set):
        scan_sizes.append(len(values) + len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(pc, "index_in", spy_index_in)
    lookup = make_common_terms([f"word{i}" for i in range(50_000)])
    assert lookup.entries(
        pa.array(["word49999", "other", "word7"], pa.large_string())
    ).tolist() == [49_999, -1, 7]
    assert sum(scan_sizes) < 10_000
