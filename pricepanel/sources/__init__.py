"""Scans of the input tables, the workbook scan and the table sinks."""
