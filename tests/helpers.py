import datetime as dt

import pandas as pd


def canon(value):
    """A comparable form of a cell: lists as tuples, instants as naive UTC."""
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and value != value:
        return None
    if value is pd.NaT:
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def rows_of(records, columns):
    out = []
    for r in records:
        out.append(tuple(canon(r[c]) for c in columns))
    return sorted(out, key=repr)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns)


def pandas_rows(pdf, columns, date_columns=()):
    records = pdf.to_dict("records")
    for r in records:
        for c in date_columns:
            v = r[c]
            if isinstance(v, (pd.Timestamp, dt.datetime)):
                r[c] = v.date()
    return rows_of(records, columns)


def date_columns(df):
    from pyspark.sql import types as T

    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]
