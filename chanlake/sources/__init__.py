"""Sources: table folders, the message lake, the image lake and the channel feed."""
