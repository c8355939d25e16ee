"""A small hand-made clinic (made up for the tests: names, codes and notes are
invented) with answers worked out by hand. Empty CSV field = NULL."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import SparkSession

from wardline.sources.schemas import SCHEMAS
from wardline.sources.tables import Tables

ROWS = {
    "person": """\
1,Person 01,11111111111,1990-03-12,true,555-0001
2,Person 02,22222222222,1985-07-25,false,555-0002
3,Person 03,33333333333,2001-11-02,false,555-0003
4,Person 04,44444444444,1978-01-30,true,555-0004
5,Person 05,55555555555,1995-09-18,false,555-0005
6,Person 06,66666666666,1970-05-10,true,555-0006
7,Person 07,77777777777,1968-12-22,false,555-0007
8,Person 08,88888888888,1975-04-03,false,555-0008
9,Person 09,99999999999,1972-08-14,true,555-0009
10,Person 10,10101010101,1969-02-27,false,555-0010
11,Person 11,12121212121,1998-06-08,true,555-0011
12,Person 12,13131313131,1999-10-19,false,555-0012
13,Person 13,14141414141,2000-03-05,false,555-0013
14,Person 14,15151515151,1997-12-11,true,555-0014
15,Person 15,16161616161,2001-01-23,false,555-0015
""",
    "patient": """\
1,INS-A-1,Metamizole,O+
2,INS-B-2,,A+
3,,Penicillin; Lactose,B-
4,INS-C-4,Shellfish,AB+
5,INS-A-5,,O-
""",
    "professional": """\
6,LIC-1006,2005-02-01,Internal medicine
7,LIC-1007,2003-08-15,Surgery
8,LIC-1008,2010-05-20,Pediatrics
9,LIC-1009,2001-09-10,Cardiology
10,LIC-1010,2007-11-30,Orthopedics
11,LIC-2011,2024-02-01,Internal medicine
12,LIC-2012,2024-02-01,Surgery
13,LIC-2013,2023-02-01,Pediatrics
14,LIC-2014,2022-02-01,Cardiology
15,LIC-2015,2024-02-01,Orthopedics
""",
    "preceptor": "6,Doctor\n7,Master\n8,Doctor\n9,Postdoc\n10,Specialist\n",
    "resident": "11,R1\n12,R1\n13,R2\n14,R3\n15,R1\n",
    "care_unit": "1,Central ward,Ward,40\n2,ICU adult,ICU,10\n3,Emergency 24h,Emergency,25\n4,Ambulatory,Outpatient,0\n",
    "med_procedure": """\
1,PR-1,Suture simple,20,MEDIUM,
2,PR-2,Blood draw,10,LOW,
3,PR-3,Administer medication,5,LOW,
4,PR-4,Intubation,30,HIGH,
5,PR-5,Drain abscess,40,MEDIUM,
6,PR-6,Puncture lumbar,35,HIGH,
7,PR-7,Change dressing,15,LOW,
8,PR-8,Resuscitation,25,HIGH,
""",
    "encounter": """\
1,2025-05-02 08:30:00,45,1,11,6,1,,
2,2025-05-03 09:15:00,30,2,12,6,1,,
3,2025-05-05 10:00:00,60,3,11,6,3,,
4,2025-05-08 14:20:00,25,1,13,6,2,,
5,2025-05-12 16:45:00,50,4,14,6,2,,
6,2025-05-15 11:10:00,20,5,15,6,4,,
7,2025-05-18 08:00:00,35,2,12,7,3,,
8,2025-05-20 13:30:00,40,3,13,8,1,,
9,2025-05-22 15:00:00,55,4,14,9,2,,
10,2025-05-25 09:40:00,30,1,11,10,4,,
""",
    "encounter_procedure": """\
1,2,1,12,2025-05-02 08:40:00,note a,true
1,7,2,18,2025-05-02 09:00:00,note b,false
2,1,1,22,2025-05-03 09:30:00,note c,true
2,4,1,33,2025-05-03 09:50:00,note d,true
3,3,3,6,2025-05-05 10:20:00,note e,false
4,6,1,38,2025-05-08 15:05:00,note f,true
4,2,1,11,2025-05-08 14:45:00,note g,false
5,8,1,27,2025-05-12 17:15:00,note h,true
6,7,1,14,2025-05-15 11:15:00,note i,false
7,1,2,25,2025-05-18 08:10:00,note j,true
7,5,1,42,2025-05-18 08:30:00,note k,true
8,2,1,10,2025-05-20 13:45:00,note l,false
9,4,1,31,2025-05-22 15:20:00,note m,true
10,3,1,5,2025-05-25 10:05:00,note n,false
""",
    "roster": """\
1,Mon,Morning,1,11,6,1
2,Mon,Afternoon,1,12,6,1
3,Tue,Night,2,13,7,1
4,Wed,Morning,2,14,8,1
5,Thu,Afternoon,3,15,9,1
6,Mon,Morning,1,12,6,1
""",
}


def _value(text: str, dtype: str):
    if text == "":
        return None
    if dtype in ("bigint", "int"):
        return int(text)
    if dtype == "boolean":
        return text == "true"
    if dtype == "date":
        return dt.date.fromisoformat(text)
    if dtype == "timestamp_ntz":
        return dt.datetime.fromisoformat(text)
    if dtype.startswith("decimal"):
        import decimal
        return decimal.Decimal(text)
    return text


def fixture_tables(spark: SparkSession, overrides: dict | None = None) -> Tables:
    frames = {}
    for name, text in ROWS.items():
        schema = SCHEMAS[name]
        rows = [tuple(_value(v, f.dataType.simpleString()) for v, f in zip(rec, schema.fields))
                for rec in csv.reader(io.StringIO(text))]
        frames[name] = spark.createDataFrame(rows, schema)
    frames.update(overrides or {})
    return Tables.of(spark, frames)
