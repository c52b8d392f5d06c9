"""Built-in report panels, held as data.

Each panel filters one host and one measurement, keeps names matching a
regex ('' keeps all) and groups by name. `stack`, `legend` and `table` are
display flags; `needs` lists the section headers a host's files must have;
`fn` is 'mean' or 'sum_by_command' (the process panel, summed per name and
command); `mirror` negates series whose label matches it.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Panel:
    row: str
    panel: str
    measurement: str
    regex: str = ""
    stack: bool = False
    legend: bool = False
    table: bool = False
    needs: tuple[str, ...] = ()
    fn: str = "mean"
    mirror: str | None = None
    per_cpu: bool = False


CPU_FIELDS = "^User%|^Sys%|^Wait%|^Idle%"

# The 31 AIX panel definitions (the last one repeats per CPUnn section).
AIX_PANELS: tuple[Panel, ...] = (
    Panel("cpu", "total", "CPU_ALL", CPU_FIELDS, stack=True, legend=True),
    Panel("cpu", "partition", "LPAR", "PhysicalC|entitled|virtualC", legend=True),
    Panel("cpu", "run queue", "PROC", "Runnable", legend=True),
    Panel("cpu", "async I/O", "PROCAIO", "", legend=True),
    Panel("memory", "physical", "MEM", "MB"),
    Panel("memory", "usage", "MEMUSE", "%"),
    Panel("adapters", "throughput", "IOADAPT", "KB", stack=True, legend=True),
    Panel("adapters", "paging", "PAGE", "pgs"),
    Panel("fibre channel", "read", "FCREAD", "", stack=True, legend=True, needs=("FCREAD",)),
    Panel("fibre channel", "write", "FCWRITE", "", stack=True, legend=True, needs=("FCREAD",)),
    Panel("fibre channel", "transfers in", "FCXFERIN", "", stack=True, legend=True, needs=("FCREAD",)),
    Panel("fibre channel", "transfers out", "FCXFEROUT", "", stack=True, legend=True, needs=("FCREAD",)),
    Panel("adapter table", "transfers", "IOADAPT", "xfer", table=True),
    Panel("network", "throughput", "NET", "KB", stack=True, legend=True, mirror="read"),
    Panel("network", "packets", "NETPACKET", "", stack=True, legend=True),
    Panel("network", "errors", "NETERROR", "", stack=True),
    Panel("shared ethernet", "throughput", "SEA", "KB", stack=True, legend=True, needs=("SEA",)),
    Panel("shared ethernet", "physical", "SEACHPHY", "KB", stack=True, legend=True, needs=("SEA", "SEACHPHY")),
    Panel("processes", "cpu", "TOP", "%CPU", fn="sum_by_command"),
    Panel("file systems", "used", "JFSFILE", "", table=True),
    Panel("disk read", "throughput", "DISKREAD", ""),
    Panel("disk read", "service time", "DISKREADSERV", "", needs=("DISKREADSERV",)),
    Panel("disk write", "throughput", "DISKWRITE", ""),
    Panel("disk write", "service time", "DISKWRITESERV", "", needs=("DISKWRITESERV",)),
    Panel("disk transfers", "reads", "DISKRXFER", ""),
    Panel("disk transfers", "all", "DISKXFER", ""),
    Panel("disk I/O", "reads", "DISKRIO", ""),
    Panel("disk I/O", "writes", "DISKWIO", ""),
    Panel("disk activity", "busy", "DISKBUSY", ""),
    Panel("disk activity", "wait", "DISKWAIT", ""),
    Panel("per cpu", "", "", CPU_FIELDS, stack=True, legend=True, per_cpu=True),
)

# The 14 Linux panel definitions.
LINUX_PANELS: tuple[Panel, ...] = (
    Panel("cpu", "total", "CPU_ALL", "%", stack=True, legend=True),
    Panel("cpu", "scan", "VM", "scan", legend=True),
    Panel("cpu", "steal", "VM", "steal"),
    Panel("cpu", "counters", "VM", "nr"),
    Panel("memory", "size", "MEM", "^active|memtotal|cached|inactive", stack=True),
    Panel("file systems", "used", "JFSFILE", ""),
    Panel("disk write", "sd", "DISKWRITE", "sd", stack=True),
    Panel("disk write", "dm", "DISKWRITE", "dm", stack=True),
    Panel("disk read", "sd", "DISKREAD", "sd", stack=True),
    Panel("disk read", "dm", "DISKREAD", "dm", stack=True),
    Panel("network", "physical", "NET", "eth|em|en", stack=True, legend=True),
    Panel("network", "docker", "NET", "docker", stack=True, legend=True),
    Panel("network", "kvm", "NET", "virbr", stack=True, legend=True),
    Panel("processes", "cpu", "TOP", "%CPU", fn="sum_by_command"),
)

CATALOGS = {"aix": AIX_PANELS, "linux": LINUX_PANELS}
# Per-CPU sections that get a panel each when all CPUs are imported.
PER_CPU_SECTION = "^CPU[0-9]+$"

# The titles that users know the panels by, in the order of the definitions above.
AIX_TITLES = (
    "CPU Total",
    "Logical Partition",
    "Run queue",
    "Asynchronous I/O",
    "Physical Memory",
    "Memory Usage",
    "Disk Adapter throughput KB/s",
    "Paging",
    "Fibre Channel Read KB/s",
    "Fibre Channel Write KB/s",
    "Fibre Channel Tranfers In/s",
    "Fibre Channel Tranfers Out/s",
    "Disk Adapter transfers",
    "Network I/O",
    "Network Packets",
    "Network Errors",
    "SEA",
    "SEA Physical Adapter Traffic Stats",
    "TOP",
    "Filespace %Used",
    "Disk Read KB/s",
    "Disk Read Service Time msec/xfer",
    "Disk Write KB/s",
    "Disk Write Service Time msec/xfer",
    "Transfers from disk (reads) per second",
    "Disk transfers per second",
    "Disk IO Reads per second",
    "Disk IO Writes per second",
    "Disk %Busy",
    "Disk Wait Queue Time msec/xfer",
)
LINUX_TITLES = (
    "CPU Total",
    "SCAN",
    "STEAL",
    "COUNTERS",
    "Memory MB",
    "Filespace %Used",
    "sdX Disk Write KB/s",
    "dm Disk Write KB/s",
    "sdX Disk Read KB/s",
    "dm Disk Read KB/s",
    "Network",
    "Docker Network",
    "KVM Network",
    "TOP",
)
