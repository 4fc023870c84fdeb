"""Conversations read back from the prefix tree."""

from pyspark.sql import functions as F

from tessera.llm.chat import prefix_tree, read_back

# made-up turns with control strings of chat templates
TURNS = [(1, 0, "user", r"a\b <|end|> <\|x \\ [INST] $1"), (1, 1, "assistant", "<|text|>\n"), (2, 0, "user", r"a\b <|end|> <\|x \\ [INST] $1"),
         (2, 1, "assistant", None), (3, None, None, None), (4, 1, "assistant", "\\"), (4, 1, "assistant", "\\"), (5, 0, "ro\n<|text|>le", "😀")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_and_shared_beginnings(spark):
    tree, conversations = prefix_tree(spark.createDataFrame(TURNS, SCHEMA))
    nodes = tree.orderBy("start").collect()
    assert len(nodes) == 7  # the first turn of conversations 1 and 2 is stored once
    assert [node.start for node in nodes] == [0, *(node.end for node in nodes[:-1])]
    assert all(node.position == sum(s.end - s.start for s in node.attends) - (node.end - node.start) for node in nodes)
    stream = "".join(node.content for node in nodes)
    attended = {node.node: "".join(stream[s.start:s.end] for s in node.attends) for node in nodes}
    contents = {node.node: node.content for node in nodes}
    for path in conversations.collect():
        for depth, node in enumerate(path.nodes):
            assert attended[node] == "".join(contents[above] for above in path.nodes[:depth + 1])
    for row in read_back(tree, conversations).collect():
        turns = [(role or "", text or "") for conv, _, role, text in TURNS if conv == row.conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert list(row.learnt) == [text for role, text in turns if role == "assistant"]


def test_ancestors_share_intervals(spark):
    # one long made-up conversation, copies of it, and conversations that leave it after some turns
    long = [(0, turn, "user", f"turn {turn}") for turn in range(60)]
    copies = [(conv, *rest) for conv in range(1, 20) for _, *rest in long]
    leaving = [(conv, turn, "user", f"turn {turn}" if turn < conv - 90 else f"own {conv}") for conv in range(100, 130) for turn in range(conv - 88)]
    tree, conversations = prefix_tree(spark.createDataFrame(long + copies + leaving, SCHEMA).repartition(5))
    nodes = {node.node: node for node in tree.collect()}
    stream = "".join(node.content for node in sorted(nodes.values(), key=lambda node: node.start))
    assert len(nodes) == 60 + 30 * 2
    for path in conversations.collect():
        last = nodes[path.nodes[-1]]
        assert "".join(stream[s.start:s.end] for s in last.attends) == "".join(nodes[node].content for node in path.nodes)
        assert all(one.end < other.start for one, other in zip(last.attends, last.attends[1:]))


def test_no_conversations(spark):
    tree, conversations = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.count() == conversations.count() == read_back(tree, conversations.withColumn("extra", F.lit(1))).count() == 0
