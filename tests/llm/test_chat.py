import itertools
import random

from llm.chat import FOLLOWS, INSERT, LABEL, MERGE, RELABEL, ROLES, SEGMENT_TURNS, START, format_chats, known_role

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def least_cost(roles):
    """All ways to relabel the turns, tried one by one."""
    best = float("inf")
    for new in itertools.product(range(3), repeat=len(roles)):
        cost, state = 0.0, START
        for role, to in zip(map(known_role, roles), new):
            cost += 0 if role == to else LABEL if role is None else RELABEL
            cost += MERGE if to == state else 0 if to in FOLLOWS[state] else INSERT if any(to in FOLLOWS[x] for x in FOLLOWS[state]) else 99
            state = to
        best = min(best, cost)
    return best


def turns(text):
    parts = [p.split("|>\n", 1) for p in text.split("<|") if p and not p.startswith("end|>")]
    return [(role, body) for role, body in parts]


def assert_legal(text):
    state = START
    for role, _ in turns(text):
        assert ROLES.index(role) in FOLLOWS[state]
        state = ROLES.index(role)
    assert text.endswith("<|end|>\n")


def test_costs_are_least_and_results_legal(spark):
    rng = random.Random(2)
    made = {i: [rng.choice([*ROLES, "User ", None, "tool"]) for _ in range(rng.randrange(1, 7))] for i in range(150)}
    rows = [(i, k, r, f"made-up turn {k}", "x") for i, roles in made.items() for k, r in enumerate(roles)]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert set(found) == set(made)
    for i, roles in made.items():
        assert_legal(found[i].text)
        assert abs(found[i].cost - least_cost(roles)) < 1e-9
        assert all(f"made-up turn {k}" in found[i].text for k in range(len(roles)))


def test_a_long_conversation_is_joined_from_its_parts(spark):
    n = 3 * SEGMENT_TURNS + 5
    rows = [(1, k, ["user", "assistant"][k % 2] if k % 97 else "assistant", f"made-up {k}", "x") for k in range(n)]
    parts = sorted(format_chats(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.part)
    assert len(parts) > 3
    text = "".join(r.text for r in parts)
    assert_legal(text)
    assert text.count("made-up") == n


def test_rows_do_not_depend_on_partitions_or_batches(spark):
    lengths = [1 + i % 9 for i in range(300)] + [SEGMENT_TURNS, SEGMENT_TURNS + 1, 2 * SEGMENT_TURNS + 7]
    rows = [(i, k, ROLES[(i + k * k) % 3], f"made-up {k}", "x") for i, n in enumerate(lengths) for k in range(n)]
    rows += [(None, k, "user", f"made-up {k}", "x") for k in range(20)]
    chats = spark.createDataFrame(rows, SCHEMA)
    found, settings = [], {"spark.sql.shuffle.partitions": ["2", "40"], "spark.sql.execution.arrow.maxRecordsPerBatch": ["10000", "7"]}
    before = {key: spark.conf.get(key) for key in settings}
    settings["spark.sql.adaptive.coalescePartitions.enabled"] = ["true", "false"]
    before["spark.sql.adaptive.coalescePartitions.enabled"] = "true"
    try:
        for i in range(2):
            for key, values in settings.items():
                spark.conf.set(key, values[i])
            found.append(sorted(map(tuple, format_chats(chats).collect()), key=repr))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found[0] == found[1]
    assert len(found[0]) == 300 + 1 + 2 + 3 + 1


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (2, 1, "user", "<|assistant|>\nmade up", "x"), (None, 0, "user", "a", "x")]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == "<|user|>\n<|end|>\n" or found[1].text == "<|system|>\n<|end|>\n"
    assert found[2].text == "<|user|>\n< |assistant|>\nmade up<|end|>\n"
    assert found[None].merged == 0
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
