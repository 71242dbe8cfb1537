"""Readers for tables, folders of files, FITS headers, FITS-LDAC catalogues and text formats."""
