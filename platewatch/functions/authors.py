"""Column expressions for classifying author names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default name for comments with no author, and all names treated as anonymous.
ANONYMOUS = "Anonymous"
ANONYMOUS_NAMES = (ANONYMOUS, "Anonim")


def is_named(author: Column) -> Column:
    """Return true if the author name is not null, empty or anonymous."""
    return author.isNotNull() & ~author.isin("", *ANONYMOUS_NAMES)


def author_type(author: Column) -> Column:
    """Classify a name by the first matching rule: anonymous, initials, two-word name or other."""
    return (
        F.when(author.isin(*ANONYMOUS_NAMES), "Anonymous")
        .when(F.length(author) <= 3, "Short Name/Initials")
        .when(author.rlike(r"\A[A-Z][a-z]+ [A-Z][a-z]+\z"), "Full Name")
        .otherwise("Other")
    )
