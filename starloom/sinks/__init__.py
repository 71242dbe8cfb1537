"""Writers for tables, folders of files, FITS-LDAC catalogues and solution headers."""
