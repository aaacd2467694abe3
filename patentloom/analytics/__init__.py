"""Reports over the stored patents and their citations."""
