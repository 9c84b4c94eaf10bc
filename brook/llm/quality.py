"""Quality rules for documents, line by line first, in DataFrame functions alone."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.frames import computed_once, read_table, record_of

SPACE = r"[\x20\x09-\x0D]+"
#: A line with as many words and no sentence end anywhere is no prose.
UNPUNCTUATED_WORDS = 12
#: Marks that end a sentence: Unicode's Sentence_Terminal, the ellipsis and the Tibetan shads. Thai and Lao use a blank.
SENTENCE_END = (
    r"[!.?\x{589}\x{61D}-\x{61F}\x{6D4}\x{700}-\x{702}\x{7F9}\x{837}\x{839}\x{83D}\x{83E}\x{964}\x{965}\x{104A}\x{104B}"
    r"\x{1362}\x{1367}\x{1368}\x{166E}\x{1735}\x{1736}\x{17D4}\x{17D5}\x{1803}\x{1809}\x{1944}\x{1945}"
    r"\x{1AA8}-\x{1AAB}\x{1B4E}\x{1B4F}\x{1B5A}\x{1B5B}\x{1B5E}\x{1B5F}\x{1B7D}-\x{1B7F}\x{1C3B}\x{1C3C}"
    r"\x{1C7E}\x{1C7F}\x{2024}\x{203C}\x{203D}\x{2047}-\x{2049}\x{2CF9}-\x{2CFB}\x{2E2E}\x{2E3C}\x{2E53}\x{2E54}"
    r"\x{2E60}\x{2E61}\x{3002}\x{A4FF}\x{A60E}\x{A60F}\x{A6F3}\x{A6F7}\x{A876}\x{A877}\x{A8CE}\x{A8CF}\x{A92F}"
    r"\x{A9C8}\x{A9C9}\x{AA5D}-\x{AA5F}\x{AAF0}\x{AAF1}\x{ABEB}\x{FE12}\x{FE15}\x{FE16}\x{FE52}\x{FE56}\x{FE57}"
    r"\x{FF01}\x{FF0E}\x{FF1F}\x{FF61}\x{10A56}\x{10A57}\x{10F55}-\x{10F59}\x{10F86}-\x{10F89}\x{11047}\x{11048}"
    r"\x{110BE}-\x{110C1}\x{11141}-\x{11143}\x{111C5}\x{111C6}\x{111CD}\x{111DE}\x{111DF}\x{11238}\x{11239}"
    r"\x{1123B}\x{1123C}\x{112A9}\x{113D4}\x{113D5}\x{1144B}\x{1144C}\x{115C2}\x{115C3}\x{115C9}-\x{115D7}"
    r"\x{11641}\x{11642}\x{1173C}-\x{1173E}\x{11944}\x{11946}\x{11A42}\x{11A43}\x{11A9B}\x{11A9C}\x{11C41}\x{11C42}"
    r"\x{11EF7}\x{11EF8}\x{11F43}\x{11F44}\x{16A6E}\x{16A6F}\x{16AF5}\x{16B37}\x{16B38}\x{16B44}\x{16D6E}\x{16D6F}"
    r"\x{16E98}\x{1BC9F}\x{1DA88}\x{2026}\x{F0D}-\x{F12}]"
    r"|[\x{E00}-\x{EFF}][\x20\x09-\x0D]"
)
#: Separators between menu entries; a line with several short entries between them is navigation.
MENU = r"(?:^|\s)[|»›•·>]+(?:\s|$)"
#: A menu may also have one entry a line: so many lines in a row that hold up to three words and no punctuation.
ENTRY_LINES = 3
ENTRY = r"^[\x20\t]*[^\s.!?,;:]+([\x20\t]+[^\s.!?,;:]+){0,2}\s*$"
ENTRY_CHARACTERS = 40
#: Symbols that prose hardly uses, and how many of them a line may hold for each of its words.
SYMBOLS = r"[#*$%&|<>]"
SYMBOLS_PER_WORD = 0.25
#: Notices that sites put on every page.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|(accept|use[sd]?) cookies"
    r"|enable javascript|skip to (main )?content|sign up for our newsletter|click here to)\b"
)
#: Share of a line's characters that such notices need to make the line boilerplate; prose may mention them.
BOILERPLATE_SHARE = 0.25
#: Share of a document's characters that the line rules may remove.
LOSS_LIMIT = 0.5


def _line_passes(line: Column) -> Column:
    """Whether a line holds a word and breaks none of the line rules."""
    n_words = F.size(F.split(F.trim(line), SPACE))
    # Most prose has one of three marks, which are found faster alone.
    prose = (n_words < UNPUNCTUATED_WORDS) | line.rlike("[.!?]") | line.rlike(SENTENCE_END)
    menu = F.regexp_count(line, F.lit(MENU)) >= 2
    symbols = F.regexp_count(line, F.lit(SYMBOLS)) > SYMBOLS_PER_WORD * n_words
    other = F.length(F.regexp_replace(line, BOILERPLATE, ""))
    boilerplate = line.rlike(BOILERPLATE) & (other <= (1 - BOILERPLATE_SHARE) * F.length(line))
    return prose & ~menu & ~symbols & ~boilerplate


def _is_entry(line: Column) -> Column:
    """Whether a line could be one entry of a menu."""
    return (F.length(line) <= ENTRY_CHARACTERS) & line.rlike(ENTRY) & ~line.rlike(SENTENCE_END)


def _in_menu(entries: str, i: Column) -> Column:
    """Whether line ``i`` stands in a run of at least ``ENTRY_LINES`` entries."""

    def all_from(first: int) -> Column:
        return reduce(and_, [F.coalesce(F.get(entries, i + k), F.lit(False)) for k in range(first, first + ENTRY_LINES)])

    return F.get(entries, i) & reduce(or_, [all_from(-k) for k in range(ENTRY_LINES)])


def _repeated_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window found twice or more in ``words``.

    Windows are compared by a 64-bit hash. Sorted by it, equal ones are
    neighbours, so the work grows hardly faster than the text. Only texts with
    any equal windows are sorted.
    """
    w = F.col("words")
    windows = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    )
    hashed = words.withColumn("windows", windows)
    h = F.col("windows")
    ordered = F.when(
        F.size(F.array_distinct(h)) < F.size(h), F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    )
    s = F.col("ordered")
    equal = F.filter(
        s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
    )
    starts = F.sort_array(F.transform(equal, lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).alias("last"))
    covered = F.aggregate(
        starts,
        start,
        lambda a, i: F.struct((a["covered"] + F.least(i - a["last"], F.lit(3))).alias("covered"), i.alias("last")),
        lambda a: a["covered"],
    )
    return hashed.withColumn("ordered", ordered).withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def judge_documents(documents: DataFrame, carry: bool = False) -> DataFrame:
    """Every document with its measures, its cleaned text and a verdict.

    First each line is judged: navigation menus, on one line or with one entry a line, lines full of symbols,
    lines that are largely site boilerplate and long lines without any sentence end are removed, and
    of equal lines only the first stays. A document is then rejected if that
    took more than half of its characters, if it has fewer than 50 words, or
    if over half of its words stand in repeated 3-word windows.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, lost_share, kept, clean_text``, and with
    ``carry`` the other columns inside ``record``.

    A null or empty text has no words and is rejected. Repeated rows and a null
    ``doc_id`` are kept, other columns are ignored, and an empty table gives no
    rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        *[record_of(documents)] * carry,
    )
    lines = F.col("lines")
    kept = F.filter(lines, lambda x, i: ~_in_menu("entries", i) & _line_passes(x))
    cleaned = _repeated_words(split).withColumn("entries", F.transform(lines, _is_entry)).withColumn("clean_text", F.array_join(F.array_distinct(kept), "\n"))
    n_words, had = F.size("words").cast("long"), F.length(F.array_join("lines", "\n"))
    measured = cleaned.select(
        "doc_id",
        n_words.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)).alias("base_failed"),
        F.when(had > 0, 1 - F.length("clean_text") / had).otherwise(1.0).alias("lost_share"),
        "clean_text",
        *["record"] * carry,
    )
    return computed_once(measured).withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= LOSS_LIMIT))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share"
    )
