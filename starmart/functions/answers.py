"""Column expressions for encoding survey answers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

from starmart.functions.text import full_field_pattern

# Five-point Likert scale.
AGREEMENT_SCORES = {
    "Strongly agree": 5,
    "Agree": 4,
    "Neutral": 3,
    "Disagree": 2,
    "Strongly disagree": 1,
}

# Answers that are parsed as true.
YES_ANSWERS = ("yes", "true", "1")


def agreement_score(answer: Column) -> Column:
    """Map a Likert label to its score by exact match. Null or unknown answers score as neutral."""
    scale = map_from_arrays(
        lit(list(AGREEMENT_SCORES)), lit(list(AGREEMENT_SCORES.values()))
    )
    return coalesce(try_element_at(scale, answer), lit(AGREEMENT_SCORES["Neutral"]))


def yes_flag(answer: Column) -> Column:
    """Check for a yes answer, ignoring case and surrounding whitespace. Never returns null."""
    yes_pattern = "(?i-U:" + "|".join(YES_ANSWERS) + ")"
    return answer.rlike(full_field_pattern(yes_pattern)).eqNullSafe(True)
