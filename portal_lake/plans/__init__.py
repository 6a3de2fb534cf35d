"""Ready-made queries and jobs, each a function of a session and the folder of the input tables.

A plan that writes takes the lake's ``root`` as well. Without one it starts a new lake in the session's
shared folder.
"""
