import weakref
from types import SimpleNamespace

from keyfold.llm import workers


class Helper:
    def __init__(self, definition):
        self.definition = definition


def test_helper_is_built_once_and_garbage_collected_before_memory_is_released(
    monkeypatch,
):
    # Stub the session and the worker, which holds a broadcast value until a task no longer needs it.
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(
            broadcast=lambda value: SimpleNamespace(value=value)
        )
    )
    get_helper = workers.cache_per_worker(session, Helper, "words")
    assert get_helper() is get_helper() and get_helper().definition == "words"

    helper_ref = weakref.ref(get_helper())
    alive_at_release = []
    monkeypatch.setattr(
        workers,
        "return_unused_memory",
        lambda: alive_at_release.append(helper_ref() is not None),
    )
    del get_helper
    assert alive_at_release == [False]
