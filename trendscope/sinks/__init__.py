"""Writers: the cleaned event checkpoint, score text folders and document collections."""
