SELECT * FROM timed_messages WHERE lang = 'en'
