"""Column expressions for parsing HTTP Link headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARAMETER = r' *+; *+[^ ;="]++ *+= *+(?:"[^"]*+"|[^ ;="]++)'
_DESCRIBED_BY = r' *+; *+rel *+= *+(?:"describedby"|describedby(?![^ ;]))'
_DESCRIPTION_LINK = rf"\A *+<([^>]*+)>(?:(?!{_DESCRIBED_BY}){_PARAMETER})*+{_DESCRIBED_BY}(?:{_PARAMETER})*+ *+\z"


def extract_describedby_target(link_value: Column) -> Column:
    """Return the target of a well-formed header whose ``rel`` is exactly 'describedby', otherwise null."""
    is_match = link_value.contains("describedby") & link_value.rlike(_DESCRIPTION_LINK)
    return F.when(is_match, F.regexp_extract(link_value, _DESCRIPTION_LINK, 1))
