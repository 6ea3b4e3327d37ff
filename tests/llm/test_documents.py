import pyarrow as pa
import pytest

from itinera.llm.documents import returning_memory, with_results
from tests.llm.corpus import documents


def test_computed_columns_use_system_allocator(spark):
    def get_allocator_names(texts):
        return {"allocator": [pa.default_memory_pool().backend_name] * len(texts)}

    result = with_results(
        documents(spark, ["one", None, ""]), get_allocator_names, "allocator string"
    )
    assert [row.allocator for row in result.collect()] == ["system"] * 3


def test_restores_default_allocator_after_error_and_keeps_results_readable():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(KeyError), returning_memory():
        result = pa.array(["some text"] * 1000)
        raise KeyError
    assert pa.default_memory_pool().backend_name == original_backend and set(
        result.to_pylist()
    ) == {"some text"}
