"""Find benchmark questions in documents, also where numbers, names or units were changed.

Texts are compared twice: word for word in lower case, and as templates, in which typed placeholders stand for numbers,
names and what numbers count. Passages are first located by hashes of a few words at every third place of a document.
What both texts hold around such a place is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import let
from airshed.llm.storage import saved

#: So many words in a row are a passage. Shorter items must be held whole, and need ``LEAST`` words.
PASSAGE, LEAST = 10, 5
#: Documents are looked up at every so many words, with hashes so much shorter than a passage that none lies between.
STRIDE = 3
#: Hashes of the benchmark up to this number (some 30 bytes each) are sent to all tasks; more are joined by a shuffle.
MOST_SENT = 1_000_000
NUMBER = r"[0-9]+(?:[.,][0-9]+)*+"
WORDS = rf"\p{{L}}++|{NUMBER}"
#: Capitalised words with one space between them are one name.
TEMPLATE_WORDS = rf"\p{{Lu}}\p{{L}}*+(?: \p{{Lu}}\p{{L}}*+)*+|{WORDS}"


def _tokens(text: Column, template: bool) -> Column:
    """The words and numbers of a text; those of templates keep their case."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_extract_all(text if template else F.lower(text), F.lit(TEMPLATE_WORDS if template else WORDS), F.lit(0))


def _form(tokens: Column, token: Column, at: Column, template: bool) -> Column:
    """A token as it is compared: itself, or in a template the placeholder for a name, a number or the word after one."""
    if not template:
        return token
    number = (token >= "0") & (token < ":")
    before = F.get(tokens, at - 1)
    counted = (at > 0) & (before >= "0") & (before < ":")
    return F.when(number, "<number>").when(token != F.lower(token), "<name>").when(counted, "<unit>").otherwise(token)


def _hashes(text: Column, template: bool, sizes: list[int], stride: int) -> Column:
    """For each passage length, hashes of the ``STRIDE - 1`` words shorter runs that begin at every ``stride``-th token."""

    def runs(codes: Column) -> Column:
        parts = []
        for size in (s - STRIDE + 1 for s in sizes):
            starts = F.when(F.size(codes) >= size, F.sequence(F.lit(0), F.size(codes) - size, F.lit(stride)))
            parts.append(F.transform(starts, lambda i: F.xxhash64(F.lit(size), F.lit(template), *(F.get(codes, i + k) for k in range(size)))))
        return F.array(*parts)

    return let(_tokens(text, template), lambda tokens: let(F.transform(tokens, lambda t, i: F.xxhash64(_form(tokens, t, i, template))), runs))


def _compared(text: Column, template: bool) -> Column:
    """Tokens as they are compared, with their values in lower case; of a name of several words the last one counts."""

    def read(tokens: Column) -> Column:
        return F.transform(tokens, lambda t, i: F.struct(_form(tokens, t, i, template).alias("form"), F.substring_index(F.lower(t), " ", -1).alias("value")))

    return let(_tokens(text, template), read)


def _passages(theirs: Column, ours: Column, least: Column) -> Column:
    """Runs of ``least`` or more tokens that agree, as ``n_words, changed``.

    Within a run each value of the item must have become one value; several may have become the same. Half of a passage
    must be ordinary words, as a table of numbers has the form of any other.
    """
    both = F.zip_with(theirs, ours, lambda a, b: F.struct(
        F.coalesce(a["form"] == b["form"], F.lit(False)).alias("same"), (a["form"].startswith("<")).alias("slot"), a["value"].alias("theirs"), b["value"].alias("ours")))

    def runs(pairs: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(pairs) - 1)

        def border(step: int) -> Column:
            return F.filter(places, lambda i: F.get(pairs, i)["same"] & ~F.coalesce(F.get(pairs, i + step)["same"], F.lit(False)))

        return F.zip_with(border(-1), border(1), lambda first, last: F.slice(pairs, first + 1, last - first + 1))

    def judged(run: Column) -> Column:
        slots = F.array_distinct(F.transform(F.filter(run, lambda p: p["slot"]), lambda p: F.struct(p["theirs"], p["ours"])))
        return let(slots, lambda s: F.struct(
            F.size(run).alias("n_words"), F.exists(s, lambda p: p["theirs"] != p["ours"]).alias("changed"),
            ((F.size(F.array_distinct(F.transform(s, lambda p: p["theirs"]))) == F.size(s)) & (2 * F.size(F.filter(run, lambda p: ~p["slot"])) >= least)).alias("holds")))

    found = F.transform(F.filter(let(both, runs), lambda run: F.size(run) >= least), judged)
    return F.filter(found, lambda p: p["holds"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage of ``PASSAGE`` words or more.

    A passage copied word for word always counts, in any case of letters. One in which numbers, names (capitalised
    words) or counted things (words after numbers) differ counts if each value was replaced by one other throughout.

    Returns ``doc_id, text_key`` (a hash that tells rows of one id apart), ``item_id``, ``n_words`` of the longest such
    passage and whether values were ``changed`` in it. Items of 5 to 9 words must be held whole; shorter ones, null
    and empty texts match nothing. Repeated rows give one pair.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    items = items.select("item_id", "text", F.explode(F.array(F.lit(False), F.lit(True))).alias("template"))
    items = items.withColumn("tokens", F.when(F.col("template"), _compared(F.col("text"), True)).otherwise(_compared(F.col("text"), False)))
    items = saved(items.withColumn("least", F.least(F.size("tokens"), F.lit(PASSAGE))).where(F.col("least") >= LEAST), "items")
    sizes = sorted(r["least"] for r in items.select("least").distinct().collect()) or [PASSAGE]

    wanted = []
    for template in (False, True):
        own = F.get(_hashes(F.col("text"), template, sizes, stride=1), F.array_position(F.lit(sizes), F.col("least")).cast("int") - 1)
        rows = items.where(F.col("template") == template).select("item_id", "template", F.size("tokens").alias("length"), F.posexplode(own).alias("item_at", "window"))
        wanted.append(rows)
    wanted = saved(wanted[0].union(wanted[1]), "wanted")
    keys = wanted.select("window").distinct()
    keys = F.broadcast(keys) if keys.count() <= MOST_SENT else keys

    looked_up = F.concat(*(_hashes(F.col("text"), template, sizes, STRIDE) for template in (False, True)))
    found = texts.select("doc_id", "text_key", F.explode(looked_up).alias("windows")).select("doc_id", "text_key", F.posexplode("windows").alias("at", "window"))
    found = saved(found.join(keys, "window").distinct(), "matches")
    place = F.struct("item_id", "template", "length", (F.col("at") * STRIDE - F.col("item_at")).alias("shift"))
    places = found.join(wanted, "window").groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(F.collect_set(place).alias("places"))

    def beside(place: Column, plain: Column, template: Column) -> Column:
        # What the document holds where the item would stand, which may begin before the document does.
        begin, length = F.greatest(place["shift"], F.lit(0)) + 1, place["length"] + F.least(place["shift"], F.lit(0))
        ours = F.when(place["template"], F.slice(template, begin, length)).otherwise(F.slice(plain, begin, length))
        return F.struct(place["item_id"].alias("item_id"), place["template"].alias("template"), F.greatest(-place["shift"], F.lit(0)).alias("skipped"), ours.alias("ours"))

    text = F.col("text")
    around = let(_compared(text, False), lambda plain: let(_compared(text, True), lambda template: F.transform("places", lambda p: beside(p, plain, template))))
    matched = texts.join(places, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id"))).select("doc_id", "text_key", F.inline(around))
    theirs = F.slice("tokens", F.col("skipped") + 1, F.size("ours"))
    passages = matched.join(items.select("item_id", "template", "tokens", "least"), ["item_id", "template"]).select("doc_id", "text_key", "item_id", F.inline(_passages(theirs, F.col("ours"), F.col("least"))))
    return passages.groupBy("doc_id", "text_key", "item_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.max_by("changed", F.struct("n_words", ~F.col("changed"))).alias("changed"))
