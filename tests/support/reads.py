"""Helper for counting the input rows a job reads."""


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator incremented for every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
