"""Reports over the star schema, and pivoted versions for charts."""
