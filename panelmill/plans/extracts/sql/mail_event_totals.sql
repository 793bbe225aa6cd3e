SELECT mail_tags_panelist, sends + opens + clicks + bounces + complaints AS events FROM ${mail_event_matrix}
