"""Toxicity by a weighted lexicon.

The lexicon starts from well-known insults and is completed and weighted from
labelled documents: a term's weight is the log-odds of its use in toxic against
clean texts.  New terms must be used in many different surroundings, so words of
one text that was copied often do not become insults.

Scoring folds letters that only look different and digits that stand for
letters, finds all terms in one Aho-Corasick pass, leaves out terms inside an
exception phrase, and divides the summed weights by the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import slices, texts_by_id

# Insults that weigh something before any label is seen.
INSULTS = ("idiot moron imbecile cretin stupid dumbass dimwit halfwit loser scum scumbag worthless pathetic disgusting trash "
           "garbage clown jerk bastard asshole bitch whore slut retard pervert creep vermin parasite degenerate filthy "
           "dummkopf arschloch vollidiot abschaum missgeburt connard salaud abruti ordure imbécile gilipollas cabrón basura").split()
# Phrases in which such a word insults nobody.
EXCEPTIONS = ("clown fish", "class clown", "trash can", "trash bin", "trash bag", "garbage collection", "garbage collector",
              "garbage can", "pathetic fallacy", "idiot proof", "sore loser", "pond scum", "soap scum", "jerk chicken",
              "cubo de basura")
# Digits, signs and letters of other scripts, and the Latin letters they pass for.
LOOKALIKES = "0134578@$€£асеіјорѕхукмтνοαερτιάàâäãåéèêëíìîïóòôöõúùûüñçß"
LATIN = "oieastbaselaceijopsxykmtvoaeptiaaaaaaeeeeiiiiooooouuuuncs"
FOLD = str.maketrans(LOOKALIKES, LATIN)

# A term may also be a stem of so many letters, written with a star, for insults that take many endings.
STEM_LETTERS = (4, 5)
DEFAULT_WEIGHT = 3.0
MIN_SURROUNDINGS = 8


def fold(text: str) -> str:
    """Lower-case and folded text with as many characters as ``text``."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    return lower.translate(FOLD)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weights of the insults and of further terms from ``labelled (text, toxic)``, a sample of bounded size."""
    words = F.split(F.translate(F.lower("text"), LOOKALIKES, LATIN), r"[^\p{L}]+")
    uses = labelled.where("text is not null and toxic is not null").select("toxic", words.alias("w")).select(
        "toxic", F.expr("inline(transform(sequence(0, size(w) - 1), i -> struct(w[i] as term, "
                        "xxhash64(get(w, i - 1), get(w, i + 1)) as around)))")).where("length(term) > 2")
    stems = F.array("term", *(F.when(F.length("term") >= n, F.concat(F.left("term", F.lit(n)), F.lit("*"))) for n in STEM_LETTERS))
    uses = uses.select("toxic", "around", F.explode(stems).alias("term")).where("term is not null")
    toxic = F.col("toxic") == 1
    terms = uses.groupBy("term").agg(
        F.count_if(toxic).alias("toxic_uses"), F.count_if(~toxic).alias("clean_uses"),
        F.approx_count_distinct(F.when(toxic, F.col("around"))).alias("surroundings"))
    size = labelled.where("text is not null").agg(F.count_if(toxic).alias("t"), F.count_if(~toxic).alias("c")).first()
    odds = F.log((F.col("toxic_uses") + 0.5) / (size.t + 1)) - F.log((F.col("clean_uses") + 0.5) / (size.c + 1))
    scored = terms.where(F.col("toxic_uses") > 0).withColumn("weight", odds)
    strict = (F.col("surroundings") >= MIN_SURROUNDINGS) & (F.col("surroundings") * 2 >= F.col("toxic_uses")) & (F.col("weight") >= 3)
    known = [fold(w) for w in INSULTS]
    learnt = scored.where(strict | F.col("term").isin(known)).select("term", "weight")
    seen = {r.term: max(r.weight, 0.0) for r in learnt.collect()}
    return dict.fromkeys(known, DEFAULT_WEIGHT) | seen


class Matcher:
    """Finds lexicon terms as whole words, and stems as beginnings of words, outside exception phrases."""

    def __init__(self, lexicon: dict[str, float]):
        # A word, a stem and an exception phrase may have the same letters.
        entries: dict[str, dict[str, float]] = {}
        for term, weight in lexicon.items():
            stem = term.rstrip("*")
            entries.setdefault(stem, {})["stem" if stem != term else "word"] = max(weight, 0.0)
        for phrase in EXCEPTIONS:
            entries.setdefault(fold(phrase), {})["exception"] = 1.0
        self.search = ahocorasick.Automaton()
        for letters, entry in entries.items():
            self.search.add_word(letters, (len(letters), entry.get("word", 0.0), entry.get("stem", 0.0), "exception" in entry))
        self.search.make_automaton()

    def density(self, text: str | None) -> float:
        """Summed weights of the terms found, for each hundred words."""
        if not text:
            return 0.0
        found: dict[int, tuple[int, float]] = {}  # a word counts once, by its heaviest term
        clear: dict[int, int] = {}
        for last, (size, word, stem, exception) in self.search.iter(fold(text)):
            start = last - size + 1
            if text[max(start - 1, 0):start].isalnum():
                continue
            whole = not text[last + 1:last + 2].isalnum()
            weight = max(word, stem) if whole else stem
            if exception and whole:
                clear[start] = max(last, clear.get(start, -1))
            if weight > found.get(start, (0, 0.0))[1]:
                found[start] = last, weight
        # One sweep: a term is excused if an exception phrase begins no later and ends no earlier.
        total, reach, phrases = 0.0, -1, sorted(clear.items(), reverse=True)
        for start, (last, weight) in sorted(found.items()):
            while phrases and phrases[-1][0] <= start:
                reach = max(reach, phrases.pop()[1])
            total += weight if last > reach else 0.0
        return 100 * total / len(text.split()) if total else 0.0


def _densities(lexicon: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(matcher.density, batch["text"].to_pylist()), pa.float64())], ["doc_id", "density"])
    return run


def fit(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """The lexicon, and the density at which a text is as likely toxic as not: a
    third of what all but the mildest toxic texts reach, above nearly all clean ones."""
    lexicon = learn_lexicon(labelled)
    scored = labelled.select(F.col("toxic").cast("long").alias("doc_id"), "text").mapInArrow(
        _densities(lexicon), "doc_id long, density double")
    edge = scored.agg(F.expr("percentile(density, 0.02) filter (where doc_id = 1 and density > 0)").alias("toxic"),
                      F.expr("percentile(density, 0.999) filter (where doc_id = 0)").alias("clean")).first()
    mild = edge.toxic if edge.toxic is not None else DEFAULT_WEIGHT
    return lexicon, max(mild / 3, min(edge.clean or 0.0, mild), 1e-3)


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, density, score`` for every document.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) to learn from; with none, the
    built-in insults score alone.  ``score`` lies between 0 and 1 and is 0.5 or more
    where toxic is likelier.  Null and empty texts score 0; equal texts score
    alike; other columns are ignored.
    """
    lexicon, even = fit(labelled)
    return texts_by_id(docs, id_col, text_col).mapInArrow(_densities(lexicon), "doc_id long, density double").withColumn(
        "score", F.col("density") / (F.col("density") + even))


# Labelled documents used for fitting, chosen by a hash of their ids.
FIT_ROWS = 20_000


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Up to ``rows`` labelled texts; documents whose crc32 leaves 0 modulo 5 are held out."""
    chosen = labels.where("toxic is not null").where(~_held_out()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return toxicity_scores(docs, training_texts(docs, labels)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more.  Documents without an id are told apart by their text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    bad = toxicity_scores(docs.select(key.alias("doc_id"), "text"), training_texts(docs, labels)).where("score >= 0.5")
    return docs.join(bad.select(F.col("doc_id").alias("_toxic_id")), key == F.col("_toxic_id"), "left_anti")
