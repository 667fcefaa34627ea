"""Format conversations as training text, and read them back.

Control strings mark where turns begin and end. A text that holds one gets a
backslash after its first character, and one more where there are some already, so
texts can't break the format and come back unchanged.
"""

from __future__ import annotations

import re
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.templates import compile_template

TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}[INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"
)
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.S)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


@cache
def _renderer(template: str):
    return compile_template(template, {"escape": escape})


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``formatted`` text and ``learned`` spans of characters.

    ``turns`` has ``conv_id, turn, role, text``. Null roles and texts count as empty. Turns of
    equal number follow role and text, and repeated rows are repeated turns. Rows without
    a ``conv_id`` form one conversation. A conversation has to fit in a row.
    """

    def formatted(conversations: pa.Array) -> pa.Array:
        rows = []
        for turns in conversations.to_pylist():
            turns = [{"role": turn["role"] or "", "text": turn["text"] or ""} for turn in turns]
            text, learned = _renderer(template)({"turns": turns})
            rows.append({"formatted": text, "learned": [{"start": start, "end": end} for start, end in learned]})
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    formatted.__annotations__ = {"conversations": pa.Array, "return": pa.Array}
    write = F.arrow_udf(formatted, "formatted string, learned array<struct<start: bigint, end: bigint>>")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    return turns.groupBy("conv_id").agg(ordered).select("conv_id", write("turns").alias("out")).select("conv_id", "out.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text a model learns."""

    def digests(texts: pa.Array, learned: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), learned.to_pylist()):
            turns = read_turns(text)
            lesson = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), sha256(whole.encode()).hexdigest(), len(lesson), sha256(lesson.encode()).hexdigest(), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names)

    digests.__annotations__ = {"texts": pa.Array, "learned": pa.Array, "return": pa.Array}
    read = F.arrow_udf(digests, "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    return format_conversations(turns).select("conv_id", read("formatted", "learned").alias("read")).select("conv_id", "read.*")
