"""A small delivery of made-up extracts whose correct audit results are known.

Every value is invented for the tests. Empty CSV fields are nulls. The rows
cover the awkward cases: float artefacts in serials, work orders with a 'T'
suffix, a wrong serial, junk digits or no 'RMA' at all, an operation code
missing from the mapping or mapped to null, a unit without a serial row,
units at other sites or of non-RMA origin, status log ties broken by time of
day and id, an undated status entry, and a unit shipped twice.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import SparkSession

from repairlens.sources.extracts import Extracts, typed_extract
from repairlens.sources.schemas import EXTRACTS

PROCESS = """step_id,serial_no,workorder,trans_seq,sn_attr_code,operation,status,datetime_checkin,datetime_checkout
1,1001.0,RMA3000000001-1001,1,1,RMA01,PASS,2023-08-01 08:00:00,2023-08-01 09:00:00
2,1001,RMA3000000001-1001,2,1,RMA08,PASS,2023-08-01 10:00:00,2023-08-01 11:00:00
3,1001,RMA3000000001T1-1001,3,1,RMA09,PASS,2023-08-01 12:00:00,2023-08-01 13:00:00
4,1002,RMA3000000002-1002,1,1,RMA08,PASS,2023-08-02 08:00:00,2023-08-02 09:00:00
5,1002,RMA3000000002-9999,2,1,RMA99,Hold,2023-08-02 10:00:00,2023-08-02 11:00:00
6,1004,RMA3000010000RMA-1004,1,1,RMA20,,2023-08-03 08:00:00,
7,1005,RMA3000000005-1005,1,1,RMA09,PASS,2023-08-03 08:00:00,
8,1005,WO-77,1,1,RMA01,PASS,2023-08-03 10:00:00,2023-08-03 11:00:00
9,1007,RMA3000000008-1007,1,1,RMA01,scraped,2023-08-04 08:00:00,2023-08-04 09:00:00
"""

MAPPING = """operation,OPN_Map
RMA01,Receive
RMA08,Debug
RMA09,Verify
RMA20,
"""

PARAMETERS = """parameter_id,serial_no,trans_seq,sn_attr_code,attribute_code,parameter_name,parameter_value,datetime_script
1,1001.0,2,1,10,voltage,3.3,2023-08-01 10:30:00
2,1001,2,2,11,note,ok,2023-08-01 11:05:00
3,1002,1,1,10,voltage,3.1,2023-08-02 09:00:00
4,1005,1,1,10,voltage,3.2,2023-08-09 00:00:00
"""

RMA_DIM = """id,rma_number,FA_location,Serial_detail_id,created_from
1,3000000001,FBN,1,RMA
2,3000000002,FPT,2,
3,3000000003,FBN,3,RMA
4,,FBN,4,RMA
5,3000000005,OTH,5,RMA
6,3000000006,FBN,6,NONRMA
7,3000000007,FBN,99,RMA
8,3000000008,FBN,7,RMA
"""

SERIALSHIP = """id,serial_number
1,1001.0
2,1002
3,1003
4,1004
5,1005
6,1006
7,1007
"""

RMA_OPERATIONS = """id,process_status,date,RMA_dim_id
1,Created,2023-07-01,1
2,Receipt,2023-07-05,1
3,Shipped,2023-08-05,2
4,Shipped,2023-08-06,2
5,Shipped,,4
6,Receipt,2023-08-23,3
"""

REPAIR_STATUS = """id,status,date,time,RMA_dim_id
1,In Repair,2023-08-01,09:00:00,1
2,Repair Close,2023-08-01,,1
3,In Repair,2023-08-02,10:00:00,2
4,Repair Close,2023-08-02,10:00:00,2
5,In Repair,,,3
6,Repair Close,2023-08-03,08:00:00,3
7,Repair Close,2023-08-04,,4
8,Repair Close,2023-08-04,,8
"""

CURRENT_STEPS = {3, 5, 6, 8, 9}


def _rows(text: str) -> tuple[list[str], list[tuple]]:
    reader = csv.reader(io.StringIO(text.strip()))
    header = next(reader)
    return header, [tuple(v if v != "" else None for v in row) for row in reader]


def text_frame(spark: SparkSession, text: str):
    """A table of text columns from CSV text (empty fields are nulls)."""
    header, rows = _rows(text)
    return spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))


def delivery(spark: SparkSession) -> Extracts:
    """The small delivery, typed by the extract contracts."""
    process = text_frame(spark, PROCESS)
    current = process.filter(process.step_id.isin([str(s) for s in CURRENT_STEPS]))
    raw = {
        "process_steps": process,
        "current_operation": current,
        "operations_mapping": text_frame(spark, MAPPING),
        "parameter_readings": text_frame(spark, PARAMETERS),
        "rma_dim": text_frame(spark, RMA_DIM),
        "serialship": text_frame(spark, SERIALSHIP),
        "rma_operations": text_frame(spark, RMA_OPERATIONS),
        "repair_status": text_frame(spark, REPAIR_STATUS),
    }
    return Extracts(**{name: typed_extract(df, EXTRACTS[name]) for name, df in raw.items()})
