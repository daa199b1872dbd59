"""Reading and writing advert tables with declared schemas."""

from tasador.sources.tables import (export_csv, read_table, scan_csv, scan_or_empty, table_path,
                                    write_layer, write_snapshot)

__all__ = ["export_csv", "read_table", "scan_csv", "scan_or_empty", "table_path", "write_layer",
           "write_snapshot"]
