import pytest

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(autouse=True)
def small_arrow_batches(request):
    """Use small Arrow batches so that groups span batch boundaries, as they do in large partitions."""
    if "spark" not in request.fixturenames:
        yield
        return
    conf = request.getfixturevalue("spark").conf
    conf.set(_ARROW_BATCH_SIZE_KEY, "23")
    yield
    conf.unset(_ARROW_BATCH_SIZE_KEY)
