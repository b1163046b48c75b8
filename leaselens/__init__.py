"""leaselens: DHCP lease logs to network identity, as Spark jobs.

The library turns firewall DHCP lease logs into a device table (one row per
MAC address), lets people name and group devices through bulk change tables,
expires stale records, and exports "this IP address is this user" mappings and
group rosters as XML update documents.  Every operator takes and returns Spark
DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
