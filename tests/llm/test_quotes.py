import random

from airvault.llm.quotes import link_replies, reply_ordered

SCHEMA = "conv_id bigint, turn bigint, role string, text string, thread string"


def test_threads_without_quotes(spark):
    # Messages made up for this test.
    rows = [
        (1, 0, "user", "How do I sort?\nThanks", "x"),
        (1, 1, "user", "Other question", "x"),
        (1, 2, "assistant", "On Monday, Kim wrote:\n> how do I   SORT?\nUse sort().", "x"),
        (1, 3, "user", "> > How do I sort?\n> Use sort().\nIn place?", "x"),
        (1, 4, "assistant", "> Other question\nOther answer", "x"),
        (1, 5, None, "> never said\n", "x"),
        (2, 0, "user", None, "x"),
        (2, 1, "user", "> How do I sort?\nyes", "x"),
        (None, None, "user", "> alone", "x"),
        (None, 3, "user", "alone", "x"),
    ]
    found = {(r.conv_id, r.turn): (r.thread, r.position, r.reply_to, r.text) for r in reply_ordered(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        (1, 0): (0, 1, None, "How do I sort?\nThanks"),
        (1, 2): (0, 2, 0, "Use sort()."),
        (1, 3): (0, 3, 2, "In place?"),
        (1, 1): (1, 1, None, "Other question"),
        (1, 4): (1, 2, 1, "Other answer"),
        (1, 5): (5, 1, None, ""),
        (2, 0): (0, 1, None, ""),
        (2, 1): (1, 1, None, "yes"),
        (None, None): (None, 1, None, ""),
        (None, 3): (3, 1, None, "alone"),
    }


def test_repeated_messages_and_none(spark):
    rows = [(1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (1, 1, "user", "> a\nb", "x")]
    found = reply_ordered(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.thread, r.position, r.text) for r in found.collect()) == [(0, 1, "a"), (0, 2, "a"), (0, 3, "b")]
    assert reply_ordered(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_passages_come_before_common_lines(spark):
    """Messages made up for this test: both have a line in common."""
    rows = [(1, 0, "Thanks\nHow do I sort?"), (1, 1, "Thanks\nOther thing"), (1, 2, "> thanks\n> How do I sort?\nUse sort()."), (1, 3, "> Thanks\nyes")]
    found = link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string"))
    assert {r.turn: r.reply_to for r in found.collect()} == {2: 0, 3: 1}


def slow_replies(rows):
    found = {}
    for conv, turn, text in rows:
        runs = []
        for line in text.split("\n"):
            level = line[:len(line) - len(line.lstrip("> "))].count(">")
            if runs and runs[-1][0] == level:
                runs[-1][1].append(line.lstrip("> "))
            else:
                runs.append((level, [line.lstrip("> ")]))
        found[conv, turn] = runs
    replies = {}
    for (conv, turn), runs in found.items():
        votes = {}
        for level, lines in runs:
            for whole, part in [(1, lines)] * (len(lines) > 1) + [(0, [line]) for line in lines]:
                has = [t for (c, t), other in found.items() if c == conv and t < turn and any(
                    own[i:i + len(part)] == part for kind, own in other if kind == 0 for i in range(len(own)))]
                if level and has:
                    key = -level, whole, max(has)
                    votes[key] = votes.get(key, 0) + len(part)
        if votes:
            replies[conv, turn] = max((level, whole, lines, original) for (level, whole, original), lines in votes.items())[-1]
    return replies


def test_links_equal_comparing_all_messages(spark):
    """Made-up conversations with common lines, nested quotes, and equal lines in other conversations."""
    rng, rows = random.Random(8), []
    for conv in range(40):
        texts = []
        for turn in range(rng.randrange(1, 9)):
            lines = []
            for _ in range(rng.randrange(3)):
                if texts:
                    quoted = rng.choice(texts).split("\n")
                    begin = rng.randrange(len(quoted))
                    lines += [("> " if line[0] != ">" else ">") + line for line in quoted[begin:begin + rng.randrange(1, 5)]]
            lines += [rng.choice(["thanks", "yes", "no", f"say {rng.randrange(30)}"]) for _ in range(rng.randrange(1, 5))]
            texts.append("\n".join(lines))
            rows.append((conv, turn, texts[-1]))
    found = link_replies(spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string").repartition(3))
    assert {(r.conv_id, r.turn): r.reply_to for r in found.collect()} == slow_replies(rows)
