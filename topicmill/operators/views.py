"""Views that define multiple corpora over one vector table, so their runs can share scans."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from topicmill.operators.features import IdfModel


@dataclass(frozen=True, eq=False)
class View:
    """Rows filtered by ``condition`` and weighted by ``idf``. Both are optional; a null condition result is false."""

    condition: Column | None = None
    idf: IdfModel | None = None

    @property
    def is_whole(self) -> bool:
        return self.condition is None and self.idf is None

    def includes(self) -> Column:
        """Return a predicate for whether a row belongs to the view; never null."""
        return lit(True) if self.condition is None else self.condition.eqNullSafe(True)

    def of(self, vectors_df: DataFrame) -> DataFrame:
        """Apply the view's filter and IDF weighting to ``vectors_df``."""
        filtered_df = vectors_df.filter(self.includes())
        return self.idf.transform(filtered_df) if self.idf else filtered_df


FULL_VIEW = View()
