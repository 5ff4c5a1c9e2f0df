"""Document structure profiling: element shapes, XML paths, codes and schema inference."""
