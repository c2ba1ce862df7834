"""Text-corpus operators: preparing documents, pages, chats and vectors as
training data.  Each module holds one operator over DataFrames and the job that
applies it to a folder of tables."""
