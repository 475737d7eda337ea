"""Finding secrets in texts: a pattern for candidates, a random forest against false positives.

Candidates are any values of four or more characters that are assigned to a telling
name (``password=...``), and elsewhere runs of 16 or more key characters with a digit. The forest looks at their length, the changes between
kinds of characters, the share of letters that common words cover, the kind of path they come
from, and the neighbouring words. It is trained on labelled findings; by default on
``made_up_findings``, which are drawn by a hash and are nobody's secrets.

Everything runs as DataFrame expressions. Results for odd rows: a NULL or
empty text has no findings and is returned as it is; a repeated secret is removed
wherever it is found; repeated rows give repeated findings. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}"
NAMES = r"(?i)pass|pwd|secret|token|api.?key|auth|credential"
ASSIGNED = r"(?<![\w-])[\w-]{2,40}+[\"']?\s?[=:]\s?[\"']?"
#: Any value of four or more characters after a telling name, without the marks that end a clause.
NAMED_VALUE = rf"(?=[\w-]*?(?:{NAMES}(?-i))){ASSIGNED}[^\s\"'<>]{{3,}}[^\s\"'<>,;.)\]}}]"
#: What stands before a value: the name it is assigned to, or else up to two words.
BEFORE = rf"(?:{ASSIGNED}|(?<![\w-])(?:[A-Za-z]{{2,20}}+[ \t]){{1,2}}+)"
CANDIDATE = rf"(?<![\w-])(?=[\w-]{{2,40}}+[\"']?\s?[=:]){NAMED_VALUE}|{BEFORE}?{KEY}"
#: Words after which a key follows without an assignment.
ANNOUNCED = r"(?i)\b(bearer|basic|key|password|secret|token)\s(is\s)?$"
COMMON_WORDS = "about after data date file from hash have http image index item line name number page part that this time user version with word"
MARK = "[secret removed]"
TRAINING_ROWS = 4000


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``id_col``, ``path``, ``near`` (what stands before the value) and ``value`` of each candidate."""
    found = docs.select(F.col(id_col), F.col(path_col).cast("string").alias("path"), F.explode(F.regexp_extract_all(text_col, F.lit(CANDIDATE), F.lit(0))).alias("found"))
    near = F.regexp_extract("found", rf"\A{BEFORE}", 0)
    return found.select(id_col, "path", near.alias("near"), F.substring("found", F.length(near) + 1, F.length("found")).alias("value"))


def _features() -> dict[str, Column]:
    value = F.col("value")
    size = F.length(value)
    letters = F.lower(value)
    left = F.length(F.regexp_replace(letters, "|".join(COMMON_WORDS.split()), ""))
    changes = F.regexp_count(value, F.lit(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"))
    return {
        "size": size.cast("double"),
        "changes": changes / size,
        "covered": (size - left) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "upper": F.regexp_count(value, F.lit("[A-Z]")) / size,
        "joined": F.regexp_count(value, F.lit("[-_/+]")) / size,
        "marks": F.regexp_count(value, F.lit("[^A-Za-z0-9/_+-]")) / size,
        "in_code": F.coalesce(F.col("path").rlike(r"(?i)\.(py|js|java|env|ya?ml|json|ini|cfg)$").cast("double"), F.lit(0.0)),
        "named": F.col("near").rlike(NAMES).cast("double"),
        "assigned": F.col("near").rlike("[=:]").cast("double"),
        "announced": F.col("near").rlike(ANNOUNCED).cast("double"),
    }


def made_up_findings(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """Labelled findings drawn by a hash: keys and passwords (1); numbers, dates, ids and joined words (0)."""
    draw = F.sha2(F.col("id").cast("string"), 256)
    words = F.array(*map(F.lit, COMMON_WORDS.split()))

    def word(i: int) -> Column:
        return F.element_at(words, (F.pmod(F.xxhash64("id", F.lit(i)), F.size(words)) + 1).cast("int"))

    def drawn(length: int) -> Column:
        return F.substring(draw, 1, length)

    mixed = F.translate(F.upper(drawn(16)), "0123456789", "GH2JK5MNQ7")
    name = F.element_at(F.array(*map(F.lit, ["password=", "token = \"", "api_key: ", "secret=", "auth_token="])), (F.pmod("id", F.lit(5)) + 1).cast("int"))
    plain = F.element_at(F.array(*map(F.lit, ["author: ", "password: ", "tokens: ", "auth=", "secret: "])), (F.pmod("id", F.lit(5)) + 1).cast("int"))
    mark = F.substring(F.lit("!#$%&*?@"), (F.pmod("id", F.lit(8)) + 1).cast("int"), F.lit(1))
    letters = F.translate(drawn(12), "0123456789", "ghiklmnopr")
    some = F.substring(letters, F.lit(1), (F.pmod(F.xxhash64("id", F.lit(4)), F.lit(9)) + 4).cast("int"))
    year = (F.pmod("id", F.lit(90)) + 1940).cast("string")
    prose = F.when(F.pmod("id", F.lit(3)) == 0, F.lit("")).otherwise(F.concat(word(5), F.lit(" "), word(6), F.lit(" ")))
    announced = F.element_at(F.array(*map(F.lit, ["Bearer ", "the token ", "password is ", "api key ", "Basic "])), (F.pmod("id", F.lit(5)) + 1).cast("int"))
    kinds = [
        (name, F.concat(F.initcap(some), year, mark), 1),
        (name, F.concat(F.substring(mixed, 1, 3), mark, drawn(5)), 1),
        (name, F.concat(some, F.substring(year, 3, 2)), 1),
        (plain, some, 0),
        (plain, F.initcap(some), 0),
        (plain, F.concat(word(1), F.lit("_"), word(2)), 0),
        (plain, year, 0),
        (plain, F.concat(F.lit("${"), F.upper(some), F.lit("}")), 0),
        (plain, F.lit("********"), 0),
        (name, drawn(18), 1),
        (name, drawn(40), 1),
        (prose, F.concat(F.lit("AKIA"), mixed), 1),
        (announced, F.concat(mixed, drawn(16)), 1),
        (name, F.concat(mixed, drawn(12)), 1),
        (prose, F.translate(drawn(16), "abcdef", "123456"), 0),
        (F.lit("id: "), F.concat_ws("-", F.substring(draw, 1, 8), F.substring(draw, 9, 4), F.substring(draw, 13, 4), F.substring(draw, 17, 12)), 0),
        (prose, F.concat_ws("-", word(1), word(2), word(3), F.pmod("id", F.lit(2030))), 0),
        (F.lit("path="), F.concat_ws("/", word(1), word(2), word(3), F.pmod("id", F.lit(99))), 0),
    ]
    kind = F.element_at(F.array(*(F.struct(n.alias("near"), v.alias("value"), F.lit(float(y)).alias("label")) for n, v, y in kinds)), (F.pmod(F.xxhash64("id"), F.lit(len(kinds))) + 1).cast("int"))
    # Secrets are somewhat more common in code and settings than elsewhere; both kinds stand in both.
    file = F.element_at(F.array(*map(F.lit, ["src/app.py", "settings.yaml", ".env", "config.json"])), (F.pmod(F.xxhash64("id", F.lit(7)), F.lit(4)) + 1).cast("int"))
    path = F.when(F.pmod(F.xxhash64("id", F.lit(8)), F.lit(10)) < 3 + 2 * F.col("k.label"), file).otherwise("web/page.html")
    return spark.range(rows).withColumn("k", kind).select("k.*", path.alias("path"))


def _assembled(findings: DataFrame) -> DataFrame:
    features = _features()
    return VectorAssembler(inputCols=[f"f_{n}" for n in features], outputCol="features").transform(findings.withColumns({f"f_{n}": c for n, c in features.items()}))


def train(labelled: DataFrame) -> RandomForestClassificationModel:
    """A forest fitted on findings (``path``, ``near``, ``value``) with a ``label`` of 0 or 1."""
    return RandomForestClassifier(numTrees=30, maxDepth=6, seed=1).fit(_assembled(labelled))


def judge_candidates(candidates: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``candidates`` with ``score`` (0 to 1) and ``secret``."""
    judged = model.transform(_assembled(candidates)).withColumn("score", vector_to_array("probability")[1])
    return judged.select(*candidates.columns, "score", (F.col("score") >= 0.5).alias("secret"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """All candidates of all documents with the forest's judgement; values appear as digests only."""
    judged = judge_candidates(find_candidates(read_table(spark, root, "documents")), train(made_up_findings(spark)))
    return judged.select("doc_id", "near", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def remove_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark where it was found; ``n_chars`` follows, all documents stay.

    The same characters elsewhere, for example inside another word, are left alone.
    """
    # Findings come back by a digest of the text, as ids may be missing or repeated.
    keyed = docs.withColumn("__text", F.sha2("text", 256))
    judged = judge_candidates(find_candidates(keyed, "__text"), train(made_up_findings(spark))).where("secret")
    listed = judged.groupBy("__text").agg(F.collect_set(F.concat("near", "value")).alias("__secrets"))  # a text has few
    # What the pattern finds and what it leaves between make up the text again.
    between = F.split("text", CANDIDATE)
    found = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    marked = F.transform(found, lambda f: F.when(F.array_contains("__secrets", f), F.concat(F.regexp_extract(f, rf"\A{BEFORE}", 0), F.lit(MARK))).otherwise(f))
    clean = F.array_join(F.zip_with(between, marked, lambda text, f: F.concat(text, F.coalesce(f, F.lit("")))), "")
    without = keyed.join(listed, "__text", "left").withColumn("text", F.when(F.col("__secrets").isNull(), F.col("text")).otherwise(clean))
    chars = F.when(F.col("__secrets").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))
    return without.withColumn("n_chars", chars).select(*docs.columns)
