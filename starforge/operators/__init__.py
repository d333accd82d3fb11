"""Generic DataFrame operators of the warehouse: quality, cleansing, staging,
keys, dimension and fact building, restructuring, reports and OLAP."""
