"""Capture texts and documents made up for the tests."""

AIX = """AAA,progname,topas_nmon
AAA,host,LPAR1
AAA,SerialNumber,06ABC12
AAA,AIX,7.1.3.45
AAA,interval,60
BBBP,000,lparstat
CPU_ALL,CPU Total lpar1,User%,Sys%,Wait%,Idle%,Busy,PhysicalCPUs
CPU01,CPU 1 lpar1,User%,Sys%,Wait%,Idle%
DISKREADSERV,Read service time lpar1,hdisk0,hdisk1
DISKREADSERV1,Read service time lpar1,hdisk2
NFSCLIV3,NFS client v3,read,write
JFSINODE,Inodes used lpar1,/,/usr
MEM,Memory lpar1,,Real free(MB)
TOP,%CPU Utilisation
TOP,+PID,Time,%CPU,%Usr,%Sys,Threads,Size,ResText,ResData,CharIO,%RAM,Paging,Command,WLMclass
UARG,+Time,PID,PPID,COMM
ZZZZ,T0000,09:59:00,29-MAY-2015
CPU_ALL,T0000,1,1,1,97,,2
ZZZZ,T0001,10:00:00,29-MAY-2015
CPU_ALL,T0001,10.0,5.0,1.0,84.0,,2
CPU01,T0001,20.0,10.0,2.0,68.0
DISKREADSERV,T0001,1.0,4.0
DISKREADSERV1,T0001,0.5
NFSCLIV3,T0001,3,nan
JFSINODE,T0001,10,20
MEM,T0001,1,2
TOP,0000101,T0001,12.5,10.0,2.5,4,1000,50,900,7,1,0,dbwriter,Default
TOP,0000102,T0001,2.5,2.0,0.5,1,500,50,400,3,1,0,dbwriter
TOP,0000103,T0001,1.0
UARG,T0001,101,1,dbwriter
ZZZZ,T0002,10:01:00,29-MAY-2015
CPU_ALL,T0002,30.0,15.0,3.0,52.0,,2
DISKREADSERV,T0002,3.0,8.0,99.0
DISKREADSERV1,T0002,1.5
CPU_ALL,T0003,1,1,1,97,,2"""

LINUX_SEMICOLON = """AAA;progname;nmon
AAA;host;Web01
AAA;OS;Linux;5.4
NET;Network web01;eth0-read-KB/s;eth0-write-KB/s;docker0-read-KB/s;
ZZZZ;T9999;23:59:30;31-DEC-2015
NET;T9999;1,5;2,25;0,0;
ZZZZ;T10000;00:00:00;01-JAN-2016
NET;T10000;3,5;4,75;1d;"""

SYSTEM_DOC = """{"systemUtil": {"utilInfo": {"uuid": "u1"}, "utilSamples": [
  {"sampleInfo": {"timeStamp": "2016-11-21T11:24:30+0100", "status": 0},
   "serverUtil": {
     "processor": {"totalProcUnits": [16], "utilizedProcUnits": [4.5, 1, 9], "availableProcUnits": []},
     "memory": {"totalMem": [262144]},
     "sharedProcessorPool": [{"name": "pool0", "assignedProcUnits": [12]}]},
   "viosUtil": [{"name": "vios1",
     "storage": {"fiberChannelAdapters": [{"id": "fcs0", "readBytes": [2048]}]},
     "network": {"sharedAdapters": [{"id": "ent5", "type": "sea", "transferredBytes": [900]}]}}]},
  {"sampleInfo": {"timeStamp": "2016-11-21T11:25:00+0100", "status": 1, "errorInfo": [{"errMsg": "no data"}]}},
  {"sampleInfo": {"timeStamp": "2016-11-21T11:25:30+0100", "status": 2}}]}}"""

PARTITION_DOC = """{"systemUtil": {"utilInfo": {"uuid": "p1"}, "utilSamples": [
  {"sampleInfo": {"timeStamp": "2016-11-21T11:24:30+0100", "status": 0},
   "lparsUtil": [{"name": "app1",
     "processor": {"entitledProcUnits": [0.5]}, "memory": {"logicalMem": [8192]},
     "storage": {
       "virtualFiberChannelAdapters": [{"wwpn": "c050", "physicalPortWWPN": "1000", "viosId": 1}],
       "genericVirtualAdapters": [{"id": "vscsi0", "viosId": 2}]},
     "network": {
       "virtualEthernetAdapters": [{"vlanId": 10, "vswitchId": 0, "receivedBytes": [64]}],
       "sriovLogicalPorts": [{"drcIndex": "a", "sentBytes": [1]}, {"drcIndex": "b", "sentBytes": [2]}]}}]}]}}"""

SYSTEM_LIST_FEED = """<feed><entry><id>u1</id><content>
  <m:ManagedSystem xmlns:m="http://example.invalid/uom/mc/2012_10/">
    <SystemName kb="x"> sysA </SystemName>
  </m:ManagedSystem>
</content></entry></feed>"""

SYSTEM_LINK_FEED = """<feed>
  <entry><link href="https://console.example.invalid/rest/api/pcm/ManagedSystem/u1/s1.json"/><category term="ManagedSystem"/></entry>
  <entry><link href="https://console.example.invalid/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1"/><category term="LogicalPartition"/></entry>
  <entry><link href="https://console.example.invalid/pcm/ignored"/></entry>
</feed>"""

PARTITION_LINK_FEED = """<feed>
  <entry><link href="https://console.example.invalid/rest/api/pcm/ManagedSystem/u1/LogicalPartition/p1/d1.json?x=1"/><category term="LogicalPartition"/></entry>
</feed>"""
