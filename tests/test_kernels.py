"""Property-based tests for executor-side functions, using small generated inputs."""

import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.functions.json_outline import extract_element_fields
from tillhouse.operators.kernels import compress_paths

property_test_settings = settings(deadline=None, database=None, derandomize=True)
nodes = st.one_of(st.integers(-6, 6), st.sampled_from([-(2**63), 2**63 - 1]))
json_values = st.recursive(
    st.sampled_from([None, True, -3, 2.5, "7", 'x"]']),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), children),
)


def reference_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components: set[frozenset[int]] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@property_test_settings
@given(st.lists(st.tuples(nodes, nodes), max_size=25), st.integers(1, 30))
def test_path_compression_preserves_components_and_points_to_smaller_ids(edges, limit):
    schema = pa.schema({"node": pa.int64(), "root": pa.int64()})
    table = pa.Table.from_pylist(
        [{"node": node, "root": root} for node, root in edges], schema
    )
    batches = compress_paths(iter(table.to_batches(max_chunksize=4)), limit)
    compressed_edges = [
        (edge["node"], edge["root"]) for batch in batches for edge in batch.to_pylist()
    ]
    assert reference_components(compressed_edges) == reference_components(edges)
    assert all(node > root for node, root in compressed_edges)
    if len(edges) <= limit:
        assert {root for _, root in compressed_edges} == set(
            map(min, reference_components(edges))
        )


@property_test_settings
@given(
    st.lists(json_values, max_size=3),
    st.integers(0, 60),
    st.sampled_from(["", *'[]{},:"0- x']),
)
def test_json_scanner_matches_stdlib_parser(array, position, replacement):
    text = json.dumps(array)
    for candidate in (text, text[:position] + replacement + text[position + 1 :]):
        projections = extract_element_fields(candidate, ["a"])
        try:
            parsed = json.loads(candidate)
        except ValueError:
            parsed = None
        assert (projections is None) == (not isinstance(parsed, list))
        for projection, element in zip(
            projections or [], parsed if projections else [], strict=True
        ):
            value = element.get("a") if isinstance(element, dict) else None
            assert json.loads(projection).get("a") == (
                value if isinstance(value, int) or value == "7" else None
            )
