"""Capacity-monitoring (PCM) JSON documents.

The schema is fixed and declares only the keys that are read; JSON keys match
case-sensitively, unknown keys are ignored, and a body that is not valid JSON
gives no sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perfseries.functions.pcm import parse_pcm_time

_ARR = T.ArrayType(T.DoubleType())
IO_KEYS = ["numOfReads", "numOfWrites", "readBytes", "writeBytes"]
NET_KEYS = ["receivedPackets", "sentPackets", "droppedPackets", "sentBytes", "receivedBytes"]


def _metrics(*keys: str) -> list[T.StructField]:
    return [T.StructField(k, _ARR) for k in keys]


def _struct(fields: list[T.StructField]) -> T.StructType:
    return T.StructType(fields)


def _s(name: str, dtype=T.StringType()) -> T.StructField:
    return T.StructField(name, dtype)


_IO_ADAPTER = _struct([_s("id"), _s("type")] + _metrics("transmittedBytes", *IO_KEYS))
_NET_ADAPTER = _struct([_s("id"), _s("type")] + _metrics("transferredBytes", *NET_KEYS))
_STORAGE_POOL = _struct([_s("id")] + _metrics("transmittedBytes", "totalSpace", "usedSpace", *IO_KEYS))

SAMPLE_SCHEMA = _struct([
    _s("sampleType"),
    T.StructField("sampleInfo", _struct([
        _s("timeStamp"), _s("status", T.IntegerType()),
        T.StructField("errorInfo", T.ArrayType(_struct([_s("errId"), _s("errMsg")]))),
    ])),
    T.StructField("serverUtil", _struct([
        T.StructField("processor", _struct(_metrics(
            "totalProcUnits", "utilizedProcUnits", "availableProcUnits", "configurableProcUnits"))),
        T.StructField("memory", _struct(_metrics(
            "totalMem", "assignedMemToLpars", "availableMem", "configurableMem"))),
        T.StructField("sharedProcessorPool", T.ArrayType(_struct([_s("name")] + _metrics(
            "assignedProcUnits", "utilizedProcUnits", "availableProcUnits")))),
    ])),
    T.StructField("viosUtil", T.ArrayType(_struct([
        _s("id", T.LongType()), _s("name"),
        T.StructField("storage", _struct([
            T.StructField("genericPhysicalAdapters", T.ArrayType(_IO_ADAPTER)),
            T.StructField("fiberChannelAdapters", T.ArrayType(_IO_ADAPTER)),
            T.StructField("genericVirtualAdapters", T.ArrayType(_IO_ADAPTER)),
            T.StructField("sharedStoragePools", T.ArrayType(_STORAGE_POOL)),
        ])),
        T.StructField("network", _struct([
            T.StructField("genericAdapters", T.ArrayType(_NET_ADAPTER)),
            T.StructField("sharedAdapters", T.ArrayType(_NET_ADAPTER)),
        ])),
    ]))),
    T.StructField("lparsUtil", T.ArrayType(_struct([
        _s("name"),
        T.StructField("processor", _struct(_metrics(
            "maxVirtualProcessors", "maxProcUnits", "entitledProcUnits", "utilizedProcUnits",
            "utilizedCappedProcUnits", "utilizedUncappedProcUnits", "idleProcUnits", "donatedProcUnits",
            "timeSpentWaitingForDispatch", "timePerInstructionExecution"))),
        T.StructField("memory", _struct(_metrics("logicalMem", "backedPhysicalMem"))),
        T.StructField("storage", _struct([
            T.StructField("virtualFiberChannelAdapters", T.ArrayType(_struct(
                [_s("wwpn"), _s("physicalPortWWPN"), _s("viosId", T.LongType())]
                + _metrics("transmittedBytes", *IO_KEYS)))),
            T.StructField("genericVirtualAdapters", T.ArrayType(_struct(
                [_s("id"), _s("viosId", T.LongType())] + _metrics("transmittedBytes", *IO_KEYS)))),
        ])),
        T.StructField("network", _struct([
            T.StructField("virtualEthernetAdapters", T.ArrayType(_struct(
                [_s("vlanId", T.LongType()), _s("vswitchId", T.LongType()), _s("sharedEthernetAdapterId"),
                 _s("viosId", T.LongType())]
                + _metrics("transferredBytes", *NET_KEYS, "transferredPhysicalBytes", "receivedPhysicalPackets",
                           "sentPhysicalPackets", "droppedPhysicalPackets", "sentPhysicalBytes",
                           "receivedPhysicalBytes")))),
            T.StructField("sriovLogicalPorts", T.ArrayType(_struct([_s("drcIndex")] + _metrics(*NET_KEYS)))),
        ])),
    ]))),
])

DOCUMENT_SCHEMA = _struct([T.StructField("systemUtil", _struct([
    T.StructField("utilInfo", _struct([_s("uuid"), _s("name")])),
    T.StructField("utilSamples", T.ArrayType(SAMPLE_SCHEMA)),
]))])


def decode_pcm(documents: DataFrame, body: str = "body") -> DataFrame:
    """Documents with ``doc``, the decoded body, or null when it is not valid JSON."""
    valid = F.json_object_keys(F.col(body)).isNotNull()
    return documents.withColumn("doc", F.when(valid, F.from_json(F.col(body), DOCUMENT_SCHEMA)))


def scan_pcm(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per sample: ``doc_id, uuid, sample_no, ts, status, sample`` plus `keep`.

    `ts` is the sample time with its UTC offset (null when it does not parse);
    `status` is null when absent. Repeated documents give repeated rows.
    """
    keep = [c for c in (keep or []) if c != "doc_id"]
    decoded = decode_pcm(documents)
    rows = decoded.select(
        "doc_id", *keep, F.col("doc.systemUtil.utilInfo.uuid").alias("uuid"),
        F.posexplode(F.col("doc.systemUtil.utilSamples")).alias("sample_no", "sample"))
    return rows.select(
        "doc_id", *keep, "uuid", F.col("sample_no").cast("int").alias("sample_no"),
        parse_pcm_time(F.col("sample.sampleInfo.timeStamp")).alias("ts"),
        F.col("sample.sampleInfo.status").alias("status"), "sample")
