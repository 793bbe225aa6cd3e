SELECT * FROM ${primary_device}
