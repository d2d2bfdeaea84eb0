"""Source readers and table writers. All file system access in the library goes through this package."""
