"""Compare a table with a dict reference model over random operation sequences, including interrupted upserts."""

import random

import pytest

from tests.support import reopen_table, rows, read_table_state, stopping_before_commit

KEYS = range(12)
OPERATIONS = [
    "upsert",
    "upsert",
    "upsert",
    "delete",
    "delete",
    "append",
    "compact",
    "compact",
    "stopped upsert",
]


@pytest.mark.parametrize("seed", [1, 2])
def test_table_matches_reference_model_after_each_operation(
    table, items, ids, seed, at_either_size
):
    rng = random.Random(seed)
    expected = dict.fromkeys(KEYS, "first")
    table.upsert(items(*expected.items()))
    for step, operation in enumerate(rng.sample(OPERATIONS, len(OPERATIONS))):
        table = reopen_table(table)
        batch = {
            key: rng.choice([None, f"step {step}"])
            for key in rng.sample(KEYS, rng.randint(1, 6))
        }
        partition = f"2024010{rng.randint(1, 3)}"
        if operation == "upsert":
            table.upsert(items(*batch.items()), folder=partition)
            expected |= batch
        elif operation == "delete":
            table.delete(ids(*batch, None))
            expected = {key: name for key, name in expected.items() if key not in batch}
        elif operation == "append":
            table.append(items(*batch.items()), partition)
        elif operation == "compact":
            table.compact()
            assert rows(table.history(), "id", "name") == sorted(expected.items())
        else:
            with stopping_before_commit(table.index_store):
                table.upsert(items(*batch.items()), folder=partition)
        assert read_table_state(table) == sorted(
            expected.items()
        ), f"after step {step}, {operation}"
